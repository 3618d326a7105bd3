, seen AS (
  SELECT CAST(floor(lat * 1000::DOUBLE) AS BIGINT) AS x, CAST(floor(lon * 1000::DOUBLE) AS BIGINT) AS y, speed, lat, lon,
         regexp_replace(vehicle_id, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS vehicle
  FROM tracks WHERE speed IS NOT NULL),
parking AS MATERIALIZED (
  SELECT x, y FROM seen GROUP BY x, y
  HAVING 2 * count(*) FILTER (WHERE speed <= 0) >= count(*) AND count(DISTINCT vehicle) FILTER (WHERE speed <= 0) >= 2),
places AS (
  SELECT x, y, min((a, b)) AS place FROM (
    WITH RECURSIVE reach AS (
      SELECT x, y, x AS a, y AS b FROM parking
      UNION
      SELECT r.x, r.y, p.x, p.y FROM reach r JOIN parking p ON abs(p.x - r.a) <= 1 AND abs(p.y - r.b) <= 1)
    SELECT * FROM reach) GROUP BY x, y)
SELECT min((x, y))[1] AS cell_lat, min((x, y))[2] AS cell_lon, count(DISTINCT (x, y)) AS squares, count(*) AS points,
       count(DISTINCT vehicle) AS vehicles, avg(lat) AS lat, avg(lon) AS lon
FROM seen JOIN places USING (x, y) WHERE speed <= 0 GROUP BY place
