SELECT carrier_id, CAST(hour(snapshot_ts) AS INTEGER) AS hour, count(*) AS records, avg(speed_current) AS speed_mean,
       max(speed_current) AS speed_peak
FROM detail GROUP BY ALL
