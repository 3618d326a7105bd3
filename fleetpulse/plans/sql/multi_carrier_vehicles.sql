SELECT vehicle_id, count(DISTINCT carrier_id) AS carriers, list_sort(list(DISTINCT carrier_id)) AS carrier_ids,
       count(*) AS records FROM detail GROUP BY vehicle_id HAVING count(DISTINCT carrier_id) >= 2
