, p AS (SELECT snapshot_ts, carrier_id,
    max(total) FILTER (WHERE level = 'carrier') AS carrier_total, sum(total) FILTER (WHERE level = 'route') AS route_total,
    max(moving) FILTER (WHERE level = 'carrier') AS carrier_moving, sum(moving) FILTER (WHERE level = 'route') AS route_moving,
    bool_or(moving + not_moving <> total) AS bad_row
  FROM history GROUP BY snapshot_ts, carrier_id)
SELECT snapshot_ts, carrier_id, carrier_total, CAST(route_total AS BIGINT) AS route_total, carrier_moving,
       CAST(route_moving AS BIGINT) AS route_moving, bad_row FROM p
WHERE carrier_total IS NULL OR route_total IS NULL OR carrier_total <> route_total OR carrier_moving <> route_moving OR bad_row
