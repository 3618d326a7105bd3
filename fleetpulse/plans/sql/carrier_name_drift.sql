SELECT coalesce(n.carrier_id, i.carrier_id) AS carrier_id, n.name AS stored_name, i.name AS inferred_name
FROM names n FULL OUTER JOIN inferred i ON n.carrier_id = i.carrier_id
WHERE n.name IS DISTINCT FROM i.name
