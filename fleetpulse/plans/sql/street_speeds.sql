, served AS (
  SELECT CAST(floor(lat * 200::DOUBLE) AS BIGINT) AS cell_lat, CAST(floor(lon * 200::DOUBLE) AS BIGINT) AS cell_lon,
         hour(gps_ts) AS hour, vehicle_id, speed
  FROM tracks WHERE route <> '' AND speed >= 0),
usual AS (SELECT cell_lat, cell_lon, avg(speed) AS speed FROM served GROUP BY ALL)
SELECT cell_lat, cell_lon, hour, count(*) AS points, count(DISTINCT vehicle_id) AS vehicles,
       avg(s.speed) AS speed_mean, avg(s.speed) / nullif(any_value(u.speed), 0) AS speed_ratio
FROM served s JOIN usual u USING (cell_lat, cell_lon) GROUP BY cell_lat, cell_lon, hour
