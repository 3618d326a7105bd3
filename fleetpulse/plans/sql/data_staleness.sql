SELECT max(snapshot_ts) AS newest_ts,
       CAST(trunc((epoch(TIMESTAMP '2025-03-04 06:00:00') - epoch(max(snapshot_ts))) / 60) AS BIGINT) AS minutes_old FROM history
