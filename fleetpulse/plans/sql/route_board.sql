SELECT * FROM route_rows ORDER BY total DESC, snapshot_ts, carrier_id, route
