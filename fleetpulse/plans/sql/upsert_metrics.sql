, merged AS (SELECT * FROM metric_history UNION ALL SELECT * FROM feed_metric_rows)
SELECT * FROM merged QUALIFY row_number() OVER (PARTITION BY snapshot_ts, carrier_id, level, route ORDER BY ingest_key DESC) = 1
