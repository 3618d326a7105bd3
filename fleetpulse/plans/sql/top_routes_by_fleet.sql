SELECT *, CAST(row_number() OVER (ORDER BY total DESC, snapshot_ts, carrier_id, route) AS INTEGER) AS rank
FROM route_rows ORDER BY rank LIMIT 15
