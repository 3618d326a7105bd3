, placed AS (
  SELECT * FROM (SELECT * FROM detail
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, vehicle_id ORDER BY ingest_key DESC, pos DESC) = 1)
  WHERE route <> '' AND abs(lat) <= 90 AND abs(lon) <= 180),
nearest AS (
  SELECT a.snapshot_ts, a.route, a.direction, a.vehicle_id,
         min(2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))) AS km
  FROM placed a JOIN placed b ON a.snapshot_ts = b.snapshot_ts AND a.route = b.route AND a.direction = b.direction
   AND a.vehicle_id <> b.vehicle_id
  GROUP BY ALL)
SELECT snapshot_ts, route, direction, count(*) AS vehicles, min(km) AS closest_km, avg(km) AS nearest_mean_km
FROM nearest GROUP BY snapshot_ts, route, direction
