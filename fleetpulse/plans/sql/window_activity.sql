, win AS (SELECT * FROM detail WHERE snapshot_ts >= (SELECT max(snapshot_ts) FROM detail) - INTERVAL 1 HOUR),
va AS (SELECT carrier_id, vehicle_id, bool_or(state = 'moving') AS active FROM win GROUP BY carrier_id, vehicle_id)
SELECT carrier_id, count(*) AS vehicles, count(*) FILTER (WHERE active) AS active_vehicles FROM va GROUP BY carrier_id
