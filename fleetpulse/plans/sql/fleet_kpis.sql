SELECT sum(total)::BIGINT AS total, sum(moving)::BIGINT AS moving, sum(not_moving)::BIGINT AS not_moving,
       count(*) AS carriers, coalesce(sum(moving) / nullif(sum(total), 0) * 100, 0.0) AS pct_moving
FROM latest_carrier HAVING count(*) > 0
