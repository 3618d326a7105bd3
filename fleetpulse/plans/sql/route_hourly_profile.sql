SELECT route, CAST(hour(snapshot_ts) AS INTEGER) AS hour, count(*) AS rows, avg(pct_moving) AS pct_moving_mean,
       avg(total) AS vehicles_mean FROM history WHERE level = 'route' GROUP BY route, hour(snapshot_ts)
