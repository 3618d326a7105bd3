SELECT route, count(DISTINCT carrier_id) AS carriers, list_sort(list(DISTINCT carrier_id)) AS carrier_ids, count(*) AS rows
FROM history WHERE level = 'route' GROUP BY route HAVING count(DISTINCT carrier_id) >= 2
