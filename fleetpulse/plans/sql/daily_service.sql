SELECT CAST(start_ts AS DATE) AS day, carrier_id, route, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       sum(km) AS km, sum(epoch(end_ts - start_ts)) / 3600 AS hours,
       sum(km) / nullif(sum(epoch(end_ts - start_ts)) / 3600, 0) AS speed_kmh
FROM trips GROUP BY ALL
