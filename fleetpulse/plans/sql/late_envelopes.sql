, timed AS (SELECT ingest_key, snapshot_ts, landed_at,
  max(snapshot_ts) OVER (ORDER BY ingest_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM envelope_times WHERE snapshot_ts IS NOT NULL)
SELECT ingest_key, snapshot_ts, landed_at, CAST(trunc((epoch(ahead) - epoch(snapshot_ts)) / 60) AS BIGINT) AS behind_min,
       trunc((epoch(ahead) - epoch(snapshot_ts)) / 60) > 10080 AS expired
FROM timed WHERE ahead > snapshot_ts
