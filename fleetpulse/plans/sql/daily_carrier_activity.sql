SELECT CAST(snapshot_ts AS DATE) AS day, carrier_id, count(*) AS snapshots, avg(total) AS avg_total,
       max(total) AS max_total, avg(pct_moving) AS avg_pct_moving
FROM history WHERE level = 'carrier' GROUP BY CAST(snapshot_ts AS DATE), carrier_id
