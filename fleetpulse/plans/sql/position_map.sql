, cand AS (SELECT * FROM detail WHERE snapshot_ts >= TIMESTAMP '2025-03-11 00:00:00' - INTERVAL 15 MINUTE),
pick AS (SELECT * FROM cand ORDER BY md5(concat_ws('|', '0', ingest_key, CAST(pos AS VARCHAR))), ingest_key, pos LIMIT 1000)
SELECT p.ingest_key, p.pos, p.snapshot_ts, p.lat, p.lon, p.state,
       CASE p.state WHEN 'moving' THEN '#2ecc71' WHEN 'dwelling' THEN '#f39c12' WHEN 'stopped' THEN '#e74c3c' END AS color,
       p.vehicle_id, p.route, coalesce(n.name, 'Carrier ' || p.carrier_id) AS carrier_name, p.speed_current
FROM pick p LEFT JOIN names n USING (carrier_id)
