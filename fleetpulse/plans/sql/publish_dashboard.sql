, recent AS (
  SELECT m.*, i.name FROM (
    SELECT * FROM (SELECT * FROM metric_history UNION ALL SELECT * FROM feed_metric_rows)
    WHERE snapshot_ts >= TIMESTAMP '2025-03-11 00:00:00' - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, carrier_id, level, route ORDER BY ingest_key DESC) = 1) m
  LEFT JOIN inferred i USING (carrier_id)),
labelled AS (
  SELECT *, carrier_id || ' - ' || coalesce(name, 'Unknown') AS label, coalesce(name, 'Op ' || carrier_id) AS short FROM recent),
board AS (
  SELECT * FROM labelled WHERE level = 'carrier'
  QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY snapshot_ts DESC) = 1),
routes AS (
  SELECT * FROM labelled WHERE level = 'route'
  QUALIFY row_number() OVER (PARTITION BY route ORDER BY snapshot_ts DESC, carrier_id DESC) = 1),
busy AS (
  SELECT * FROM labelled WHERE level = 'route' AND total >= 5
  QUALIFY row_number() OVER (PARTITION BY route ORDER BY snapshot_ts DESC, carrier_id DESC) = 1),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total DESC, snapshot_ts, carrier_id, route) AS rank FROM routes)
SELECT 'kpis' AS view, NULL AS carrier_id, NULL AS route, NULL::TIMESTAMP AS snapshot_ts, NULL AS hour, NULL AS rank,
       NULL AS label, count(*) AS carriers, sum(total)::BIGINT AS total, sum(moving)::BIGINT AS moving,
       sum(not_moving)::BIGINT AS not_moving, coalesce(sum(moving) / nullif(sum(total), 0) * 100, 0) AS pct_moving
FROM board HAVING count(*) > 0
UNION ALL
SELECT 'carriers', carrier_id, NULL, snapshot_ts, NULL, row_number() OVER (ORDER BY total DESC, snapshot_ts, carrier_id),
       label, NULL, total, moving, not_moving, pct_moving FROM board
UNION ALL
SELECT 'routes', carrier_id, route, snapshot_ts, NULL, rank, short, NULL, total, moving, not_moving, pct_moving FROM ranked
UNION ALL
SELECT 'top_fleet', carrier_id, route, snapshot_ts, NULL, rank, short, NULL, total, moving, not_moving, pct_moving
FROM ranked WHERE rank <= 15
UNION ALL
SELECT * FROM (
  SELECT 'top_activity', carrier_id, route, snapshot_ts, NULL,
         row_number() OVER (ORDER BY pct_moving DESC, snapshot_ts, carrier_id, route) AS rank, short, NULL, total, moving,
         not_moving, pct_moving
  FROM busy) WHERE rank <= 15
UNION ALL
SELECT 'series', carrier_id, NULL, snapshot_ts, NULL, NULL, label, NULL, NULL, moving, NULL, pct_moving
FROM labelled WHERE level = 'carrier'
UNION ALL
SELECT 'heatmap', carrier_id, NULL, NULL, hour(snapshot_ts), NULL, label, NULL, NULL, NULL, NULL, avg(pct_moving)
FROM labelled WHERE level = 'carrier' GROUP BY carrier_id, hour(snapshot_ts), label
