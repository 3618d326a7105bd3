SELECT l.snapshot_ts, l.carrier_id, l.carrier_id || ' - ' || coalesce(n.name, 'Unknown') AS label, l.moving, l.pct_moving
FROM lookback l LEFT JOIN names n USING (carrier_id) WHERE l.level = 'carrier' ORDER BY l.snapshot_ts, l.carrier_id
