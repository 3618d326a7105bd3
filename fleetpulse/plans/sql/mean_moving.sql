SELECT carrier_id, avg(moving) AS mean_moving FROM history
WHERE level = 'carrier' AND snapshot_ts > TIMESTAMP '2025-03-04 06:00:00' - INTERVAL 24 HOUR GROUP BY carrier_id
