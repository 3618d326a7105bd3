SELECT ingest_key, pos, raw, reason FROM classified WHERE reason IS NOT NULL
