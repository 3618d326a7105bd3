, eligible AS (SELECT * FROM lookback WHERE level = 'route' AND total >= 5
  QUALIFY row_number() OVER (PARTITION BY route ORDER BY snapshot_ts DESC, carrier_id DESC) = 1),
rows_ AS (SELECT r.route, r.carrier_id, coalesce(n.name, 'Op ' || r.carrier_id) AS carrier_label, r.total, r.moving,
                 r.not_moving, r.pct_moving, r.snapshot_ts FROM eligible r LEFT JOIN names n USING (carrier_id))
SELECT *, CAST(row_number() OVER (ORDER BY pct_moving DESC, snapshot_ts, carrier_id, route) AS INTEGER) AS rank
FROM rows_ ORDER BY rank LIMIT 15
