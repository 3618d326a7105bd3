, merged AS (SELECT * FROM metric_history UNION ALL SELECT * FROM feed_metric_rows),
m AS (SELECT count(*) AS n FROM (SELECT DISTINCT snapshot_ts, carrier_id, level, route FROM merged)),
d AS (SELECT count(*) AS detail_rows, (epoch(max(snapshot_ts)) - epoch(min(snapshot_ts))) / 3600.0 AS span_hours FROM detail)
SELECT d.detail_rows, m.n AS metric_rows, d.span_hours,
       CASE WHEN d.span_hours < 24 THEN printf('%.1f', d.span_hours) || 'h of 7 days'
            ELSE printf('%.1f', d.span_hours / 24) || ' of 7 days' END AS span_text
FROM d, m
