, dedup AS (SELECT * FROM feed_metric_rows
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, carrier_id, level, route ORDER BY ingest_key DESC) = 1),
latest AS (SELECT * FROM dedup WHERE level = 'carrier' QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY snapshot_ts DESC) = 1)
SELECT l.carrier_id, l.carrier_id || ' - ' || coalesce(n.name, 'Unknown') AS label, l.total, l.moving, l.not_moving,
       l.pct_moving, l.snapshot_ts
FROM latest l LEFT JOIN names n USING (carrier_id) ORDER BY l.total DESC, l.carrier_id
