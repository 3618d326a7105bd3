SELECT carrier_id, name FROM inferred
