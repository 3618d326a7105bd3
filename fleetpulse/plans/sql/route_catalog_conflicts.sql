, v AS (SELECT regexp_replace(servicio_deco, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS code,
    cli_dsc AS name, row_no FROM route_catalog WHERE servicio_deco IS NOT NULL AND cli_dsc IS NOT NULL)
SELECT code, count(DISTINCT name) AS names, arg_max(name, row_no) AS winner FROM v GROUP BY code HAVING count(DISTINCT name) >= 2
