SELECT * FROM lookback WHERE level = 'route' AND carrier_id IN (4, 7, 99)
