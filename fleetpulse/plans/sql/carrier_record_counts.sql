SELECT d.carrier_id, i.name, count(*) AS records FROM detail d LEFT JOIN inferred i USING (carrier_id)
GROUP BY d.carrier_id, i.name ORDER BY d.carrier_id
