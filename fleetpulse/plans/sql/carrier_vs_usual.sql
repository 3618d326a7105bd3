, merged AS (
  SELECT * FROM (SELECT * FROM metric_history UNION ALL SELECT * FROM feed_metric_rows) WHERE level = 'carrier'
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, carrier_id ORDER BY ingest_key DESC) = 1),
latest AS (SELECT * FROM merged QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY snapshot_ts DESC) = 1)
SELECT l.carrier_id, l.snapshot_ts, l.total, l.pct_moving, count(m.snapshot_ts) AS samples,
       avg(m.total) AS total_usual, avg(m.pct_moving) AS pct_usual,
       avg(CAST(m.total < l.total AS INTEGER)) AS total_below, avg(CAST(m.pct_moving < l.pct_moving AS INTEGER)) AS pct_below
FROM latest l LEFT JOIN merged m
  ON m.carrier_id = l.carrier_id AND m.snapshot_ts < l.snapshot_ts AND hour(m.snapshot_ts) = hour(l.snapshot_ts)
GROUP BY l.carrier_id, l.snapshot_ts, l.total, l.pct_moving
