, h AS (SELECT carrier_id, CAST(hour(snapshot_ts) AS INTEGER) AS hour, avg(pct_moving) AS pct_moving_mean
  FROM history WHERE level = 'carrier' GROUP BY carrier_id, hour(snapshot_ts))
SELECT h.carrier_id, h.hour, h.carrier_id || ' - ' || coalesce(n.name, 'Unknown') AS label, printf('%02d:00', h.hour) AS hour_text,
       h.pct_moving_mean FROM h LEFT JOIN names n USING (carrier_id)
