, merged AS (
  SELECT * FROM (SELECT * FROM metric_history UNION ALL SELECT * FROM feed_metric_rows) WHERE level = 'carrier'
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, carrier_id ORDER BY ingest_key DESC) = 1),
latest AS (
  SELECT * FROM merged WHERE snapshot_ts >= TIMESTAMP '2025-03-11 00:00:00' - INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY snapshot_ts DESC) = 1),
seen AS (
  SELECT carrier_id, count(DISTINCT vehicle_id) AS vehicles,
         count(DISTINCT vehicle_id) FILTER (WHERE state = 'moving') AS active_vehicles
  FROM detail WHERE snapshot_ts >= (SELECT max(snapshot_ts) FROM detail) - INTERVAL 1 HOUR GROUP BY carrier_id)
SELECT l.carrier_id, l.carrier_id || ' - ' || coalesce(i.name, 'Unknown') AS label, l.snapshot_ts, l.total, l.moving,
       l.not_moving, l.pct_moving, coalesce(s.vehicles, 0) AS vehicles, coalesce(s.active_vehicles, 0) AS active_vehicles
FROM latest l LEFT JOIN inferred i USING (carrier_id) LEFT JOIN seen s USING (carrier_id)
