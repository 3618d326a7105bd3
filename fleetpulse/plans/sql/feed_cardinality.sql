SELECT count(DISTINCT carrier_id) AS carriers, count(DISTINCT route) AS routes FROM detail
