SELECT route, count(DISTINCT carrier_id) AS carriers, count(*) AS records FROM detail
WHERE regexp_replace(route, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') NOT IN (SELECT code FROM clean_catalog)
GROUP BY route
