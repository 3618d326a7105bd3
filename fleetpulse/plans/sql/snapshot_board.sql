, current AS (SELECT ingest_key FROM parsed ORDER BY snapshot_ts DESC, ingest_key DESC LIMIT 1)
SELECT carrier_id, total, moving, pct_moving FROM feed_metric_rows
WHERE level = 'carrier' AND ingest_key = (SELECT ingest_key FROM current)
ORDER BY total DESC, carrier_id
