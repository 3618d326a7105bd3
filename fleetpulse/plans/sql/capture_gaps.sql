, snaps AS (SELECT DISTINCT snapshot_ts FROM parsed),
pairs AS (SELECT lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS from_ts, snapshot_ts AS to_ts FROM snaps)
SELECT from_ts, to_ts, (epoch(to_ts) - epoch(from_ts)) / 60.0 AS gap_min FROM pairs
WHERE from_ts IS NOT NULL AND (epoch(to_ts) - epoch(from_ts)) / 60.0 > 10
