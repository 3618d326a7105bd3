SELECT l.carrier_id, l.carrier_id || ' - ' || coalesce(n.name, 'Unknown') AS label, l.moving, l.not_moving, l.total
FROM latest_carrier l LEFT JOIN names n USING (carrier_id) ORDER BY l.total, l.snapshot_ts, l.carrier_id
