SELECT vehicle_id, snapshot_ts, carrier_id, route, lat, lon, state, speed_current, age_min FROM detail
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY snapshot_ts DESC, ingest_key DESC, pos DESC) = 1
