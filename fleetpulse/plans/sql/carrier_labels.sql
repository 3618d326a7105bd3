, ids AS (SELECT carrier_id FROM names UNION SELECT carrier_id FROM metric_history)
SELECT i.carrier_id, n.name, i.carrier_id || ' - ' || coalesce(n.name, 'Unknown') AS label_id_name,
       coalesce(n.name, 'Op ' || i.carrier_id) AS label_short, coalesce(n.name, 'Carrier ' || i.carrier_id) AS label_long
FROM ids i LEFT JOIN names n USING (carrier_id) ORDER BY i.carrier_id
