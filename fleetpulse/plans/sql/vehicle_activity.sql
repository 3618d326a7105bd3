, win AS (SELECT * FROM detail WHERE snapshot_ts >= (SELECT max(snapshot_ts) FROM detail) - INTERVAL 1 HOUR)
SELECT carrier_id, vehicle_id, bool_or(state = 'moving') AS active, count(*) AS observations FROM win GROUP BY carrier_id, vehicle_id
