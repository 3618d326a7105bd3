, acc AS (SELECT ingest_key, count(*) FILTER (WHERE reason IS NULL) AS accepted FROM classified GROUP BY ingest_key),
base AS (SELECT e.*, coalesce(len(posiciones), 0) AS n_strings, coalesce(a.accepted, 0) AS accepted
         FROM envelope_times e LEFT JOIN acc a USING (ingest_key))
SELECT b.ingest_key, b.snapshot_ts, b.snapshot_ts IS NOT NULL AND b.n_strings > 0 AS valid,
       CAST(b.n_strings AS INTEGER) AS n_strings, CAST(b.accepted AS BIGINT) AS accepted,
       CAST(CASE WHEN b.snapshot_ts IS NULL THEN b.n_strings ELSE b.n_strings - b.accepted END AS BIGINT) AS rejected,
       EXISTS (SELECT 1 FROM feed_envelopes o WHERE o.ingest_key < b.ingest_key AND b.fecha_consulta IS NOT NULL
               AND o.fecha_consulta = b.fecha_consulta
               AND ((o.posiciones IS NULL AND b.posiciones IS NULL) OR o.posiciones IS NOT DISTINCT FROM b.posiciones)) AS redelivery,
       CAST(trunc((epoch(b.landed_at) - epoch(b.snapshot_ts)) / 60) AS BIGINT) AS late_min
FROM base b
