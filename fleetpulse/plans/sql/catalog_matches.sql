, pairs AS (SELECT DISTINCT carrier_id, route FROM detail)
SELECT p.carrier_id, p.route, c.code, c.name FROM pairs p
JOIN clean_catalog c ON regexp_replace(p.route, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') = c.code
