SELECT carrier_id, route, arg_min(ingest_key, (ingest_key, pos)) AS first_ingest_key,
       arg_min(pos, (ingest_key, pos)) AS first_pos, count(*) AS records
FROM detail GROUP BY carrier_id, route
