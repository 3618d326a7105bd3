, anchors AS (SELECT DISTINCT snapshot_ts AS anchor_ts FROM detail),
pairs AS (SELECT a.anchor_ts, d.carrier_id, d.vehicle_id, bool_or(d.state = 'moving') AS active
          FROM anchors a JOIN detail d ON d.snapshot_ts BETWEEN a.anchor_ts - INTERVAL 1 HOUR AND a.anchor_ts
          GROUP BY a.anchor_ts, d.carrier_id, d.vehicle_id)
SELECT anchor_ts, carrier_id, count(*) AS vehicles, count(*) FILTER (WHERE active) AS active_vehicles
FROM pairs GROUP BY anchor_ts, carrier_id
