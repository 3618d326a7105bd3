SELECT route, direction, count(*) AS records, count(*) FILTER (WHERE state = 'moving') AS moving,
       round_even(count(*) FILTER (WHERE state = 'moving') / count(*) * 100 * 10, 0) / 10 AS pct_moving
FROM detail GROUP BY route, direction
