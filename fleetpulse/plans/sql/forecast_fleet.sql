, merged AS (
  SELECT *, CAST(snapshot_ts AS DATE) AS date, hour(snapshot_ts) AS hour
  FROM (SELECT * FROM metric_history UNION ALL SELECT * FROM feed_metric_rows) WHERE level = 'carrier'
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, carrier_id ORDER BY ingest_key DESC) = 1),
earlier AS (SELECT * FROM merged WHERE date < (SELECT max(date) FROM merged)),
usual AS (SELECT carrier_id, hour, avg(total) AS usual FROM earlier GROUP BY ALL),
actual AS (
  SELECT carrier_id, hour, avg(total) AS actual FROM merged
  WHERE date = (SELECT max(date) FROM merged) GROUP BY ALL),
weighted AS (
  SELECT *, 0.5 ** ((max(date) OVER (PARTITION BY carrier_id) - date) / 7) AS weight FROM earlier JOIN usual USING (carrier_id, hour)),
level AS (
  SELECT carrier_id, coalesce(sum(weight * total) / nullif(sum(weight * usual), 0), 1) AS ratio,
         sum(weight * total) / sum(weight) AS recent
  FROM weighted GROUP BY carrier_id)
SELECT l.carrier_id, h.hour, (SELECT max(date) FROM merged) AS day,
       coalesce(u.usual * l.ratio, l.recent) AS forecast, u.usual, a.actual
FROM level l CROSS JOIN (SELECT unnest(range(24)) AS hour) h
LEFT JOIN usual u USING (carrier_id, hour) LEFT JOIN actual a USING (carrier_id, hour)
