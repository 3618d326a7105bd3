-- Shared definitions: parsed feed, detail table, deduplicated history and
-- dimensions, for DuckDB over the tables registered under their names.
envelope_times AS (
  SELECT ingest_key, fecha_consulta, posiciones, landed_at,
         CASE WHEN regexp_full_match(fecha_consulta, '\d{14}')
              THEN try_strptime(fecha_consulta, '%Y%m%d%H%M%S') END AS snapshot_ts
  FROM feed_envelopes),
exploded AS (
  SELECT ingest_key, snapshot_ts,
         CAST(unnest(range(len(posiciones))) AS INTEGER) AS pos, unnest(posiciones) AS raw
  FROM envelope_times WHERE snapshot_ts IS NOT NULL AND posiciones IS NOT NULL),
split AS (SELECT *, string_split(coalesce(raw, ''), ';') AS f FROM exploded),
fields AS (
  SELECT ingest_key, snapshot_ts, pos, raw, len(f) AS n_fields,
         f[1] AS t0, f[2] AS vehicle_id, f[3] AS lat_t, f[4] AS lon_t, f[5] AS v0, f[7] AS carrier_t,
         f[8] AS route, f[9] AS direction, f[17] AS v1, f[29] AS v2, f[41] AS v3
  FROM split),
numbers AS (
  SELECT *,
    CASE WHEN regexp_full_match(v0, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(v0 AS DOUBLE)) THEN TRY_CAST(v0 AS DOUBLE) END AS s0,
    CASE WHEN regexp_full_match(v1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(v1 AS DOUBLE)) THEN TRY_CAST(v1 AS DOUBLE) END AS s1,
    CASE WHEN regexp_full_match(v2, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(v2 AS DOUBLE)) THEN TRY_CAST(v2 AS DOUBLE) END AS s2,
    CASE WHEN regexp_full_match(v3, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(v3 AS DOUBLE)) THEN TRY_CAST(v3 AS DOUBLE) END AS s3,
    CASE WHEN regexp_full_match(lat_t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(lat_t AS DOUBLE)) THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon_t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(lon_t AS DOUBLE)) THEN TRY_CAST(lon_t AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(carrier_t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(carrier_t AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(carrier_t AS DOUBLE)) AS BIGINT) END AS carrier_id,
    CASE WHEN regexp_full_match(t0, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(t0, '%d-%m-%Y %H:%M:%S') END AS gps_ts
  FROM fields),
measured AS (
  SELECT *,
    (s0 IS NOT NULL)::INT + (s1 IS NOT NULL)::INT + (s2 IS NOT NULL)::INT + (s3 IS NOT NULL)::INT AS n_speeds,
    list_max([s0, s1, s2, s3]) AS speed_max, list_min([s0, s1, s2, s3]) AS speed_min,
    coalesce(s0, s1, s2, s3) AS speed_current,
    0.0 + coalesce(s0, 0.0) + coalesce(s1, 0.0) + coalesce(s2, 0.0) + coalesce(s3, 0.0) AS speed_sum,
    (epoch(snapshot_ts) - epoch(gps_ts)) / 60.0 AS age_min
  FROM numbers),
classified AS (
  SELECT *,
    CASE WHEN n_fields < 12 THEN 'short' WHEN n_speeds = 0 THEN 'no_speed'
         WHEN gps_ts IS NULL THEN 'bad_gps_time' WHEN age_min > 10 THEN 'stale'
         WHEN carrier_id IS NULL THEN 'bad_carrier' WHEN lat IS NULL OR lon IS NULL THEN 'bad_position'
    END AS reason,
    CASE WHEN speed_max > 5 THEN 'moving' WHEN speed_max > 0 THEN 'dwelling' ELSE 'stopped' END AS state,
    CASE WHEN n_speeds > 0 THEN CAST(printf('%.1f', speed_sum / n_speeds) AS DOUBLE) END AS speed_avg
  FROM measured),
parsed AS (
  SELECT snapshot_ts, vehicle_id, carrier_id, route, direction, lat, lon, speed_current, speed_max, speed_min,
         speed_avg, state, age_min, ingest_key, pos
  FROM classified WHERE reason IS NULL),
detail AS (
  SELECT * FROM parsed WHERE snapshot_ts >= (SELECT max(snapshot_ts) FROM parsed) - INTERVAL 168 HOUR),
feed_metrics AS (
  SELECT snapshot_ts, carrier_id, 'carrier' AS level, CAST(NULL AS VARCHAR) AS route, count(*) AS total,
         count(*) FILTER (WHERE state = 'moving') AS moving, ingest_key
  FROM parsed GROUP BY ingest_key, snapshot_ts, carrier_id
  UNION ALL
  SELECT snapshot_ts, carrier_id, 'route', route, count(*), count(*) FILTER (WHERE state = 'moving'), ingest_key
  FROM parsed GROUP BY ingest_key, snapshot_ts, carrier_id, route),
feed_metric_rows AS (
  SELECT snapshot_ts, carrier_id, level, route, CAST(total AS BIGINT) AS total, CAST(moving AS BIGINT) AS moving,
         CAST(total - moving AS BIGINT) AS not_moving,
         round_even(moving / total * 100 * 10, 0) / 10 AS pct_moving, ingest_key
  FROM feed_metrics),
history AS (
  SELECT * FROM metric_history
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, carrier_id, level, route ORDER BY ingest_key DESC) = 1),
names AS (
  SELECT TRY_CAST(carrier_key AS BIGINT) AS carrier_id, name FROM carrier_names
  WHERE TRY_CAST(carrier_key AS BIGINT) IS NOT NULL),
clean_catalog AS (
  SELECT regexp_replace(servicio_deco, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS code,
         cli_dsc AS name, row_no
  FROM route_catalog WHERE servicio_deco IS NOT NULL AND cli_dsc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_no DESC) = 1),
lookback AS (
  SELECT * FROM history WHERE snapshot_ts >= TIMESTAMP '2025-03-04 06:00:00' - INTERVAL 24 HOUR),
latest_carrier AS (
  SELECT * FROM lookback WHERE level = 'carrier'
  QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY snapshot_ts DESC) = 1),
latest_route AS (
  SELECT * FROM lookback WHERE level = 'route'
  QUALIFY row_number() OVER (PARTITION BY route ORDER BY snapshot_ts DESC, carrier_id DESC) = 1),
route_rows AS (
  SELECT r.route, r.carrier_id, coalesce(n.name, 'Op ' || r.carrier_id) AS carrier_label, r.total, r.moving,
         r.not_moving, r.pct_moving, r.snapshot_ts
  FROM latest_route r LEFT JOIN names n USING (carrier_id)),
inferred AS (
  SELECT i.carrier_id, coalesce(w.name, 'Carrier ' || i.carrier_id) AS name
  FROM (SELECT DISTINCT carrier_id FROM detail) i
  LEFT JOIN (
    SELECT carrier_id, name FROM (
      SELECT p.carrier_id, c.name, count(*) AS votes, min(p.first) AS first
      FROM (SELECT carrier_id, route, min((ingest_key, pos)) AS first FROM detail GROUP BY carrier_id, route) p
      JOIN clean_catalog c
        ON regexp_replace(p.route, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') = c.code
      GROUP BY p.carrier_id, c.name)
    QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY votes DESC, first) = 1) w
  USING (carrier_id)),
blocks AS (
  SELECT c.vehicle_id, c.carrier_id, c.route, c.direction, c.ingest_key, c.pos, b.block,
         s.f[12 * b.block + 1] AS t, s.f[12 * b.block + 3] AS lat_t, s.f[12 * b.block + 4] AS lon_t,
         s.f[12 * b.block + 5] AS speed_t
  FROM classified c JOIN split s USING (ingest_key, pos), (SELECT unnest(range(4)) AS block) b
  WHERE c.reason IS NULL),
points AS (
  SELECT vehicle_id, carrier_id, route, direction, ingest_key, pos, block,
    CASE WHEN regexp_full_match(t, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(t, '%d-%m-%Y %H:%M:%S') END AS gps_ts,
    CASE WHEN regexp_full_match(lat_t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(lat_t AS DOUBLE)) THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lon_t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(lon_t AS DOUBLE)) THEN TRY_CAST(lon_t AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(speed_t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(speed_t AS DOUBLE)) THEN TRY_CAST(speed_t AS DOUBLE) END AS speed
  FROM blocks),
tracks AS (
  SELECT vehicle_id, gps_ts, carrier_id, route, direction, lat, lon, speed FROM points
  WHERE gps_ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, gps_ts ORDER BY ingest_key DESC, pos DESC, block DESC) = 1),
steps AS (
  SELECT *, lag(gps_ts) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
         coalesce(lag((carrier_id, route, direction)) OVER w = (carrier_id, route, direction)
                  AND gps_ts - lag(gps_ts) OVER w <= INTERVAL 1 HOUR, false) AS goes_on
  FROM tracks WINDOW w AS (PARTITION BY vehicle_id ORDER BY gps_ts)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY vehicle_id ORDER BY gps_ts) AS trip,
         CASE WHEN goes_on THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ** 2
           + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2))) ELSE 0 END AS km
  FROM steps),
trips AS (
  SELECT vehicle_id, min(gps_ts) AS start_ts, max(gps_ts) AS end_ts, any_value(carrier_id) AS carrier_id,
         any_value(route) AS route, any_value(direction) AS direction, count(*) AS points, sum(km) AS km,
         max(speed) AS speed_peak
  FROM numbered GROUP BY vehicle_id, trip)
