, placed AS (
  SELECT *, CAST(floor(lat * 200::DOUBLE) AS BIGINT) AS x, CAST(floor(lon * 200::DOUBLE) AS BIGINT) AS y,
         regexp_replace(vehicle_id, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS vehicle
  FROM numbered WHERE route <> ''),
visits AS MATERIALIZED (SELECT DISTINCT route, direction, x, y, vehicle FROM placed),
met AS (
  SELECT DISTINCT v.* FROM visits v JOIN visits o
    ON o.route = v.route AND o.direction = v.direction AND o.vehicle <> v.vehicle
   AND abs(o.x - v.x) <= 1 AND abs(o.y - v.y) <= 1),
fleets AS (SELECT route, direction, count(DISTINCT vehicle) - 1 AS peers FROM visits GROUP BY ALL)
SELECT p.vehicle_id, min(p.gps_ts) AS start_ts, any_value(p.carrier_id) AS carrier_id, p.route, p.direction,
       count(*) AS points, count(*) FILTER (WHERE m.vehicle IS NULL) AS off_points, any_value(f.peers) AS peers
FROM placed p LEFT JOIN met m USING (route, direction, x, y, vehicle) JOIN fleets f USING (route, direction)
GROUP BY p.vehicle_id, p.trip, p.route, p.direction
