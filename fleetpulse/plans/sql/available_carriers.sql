SELECT DISTINCT l.carrier_id, l.carrier_id || ' - ' || coalesce(n.name, 'Unknown') AS label
FROM lookback l LEFT JOIN names n USING (carrier_id) ORDER BY l.carrier_id
