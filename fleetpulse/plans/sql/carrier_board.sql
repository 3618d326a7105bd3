SELECT l.carrier_id, l.carrier_id || ' - ' || coalesce(n.name, 'Unknown') AS label, l.total, l.moving,
       l.not_moving, l.pct_moving, l.snapshot_ts
FROM latest_carrier l LEFT JOIN names n USING (carrier_id) ORDER BY l.total DESC, l.snapshot_ts, l.carrier_id
