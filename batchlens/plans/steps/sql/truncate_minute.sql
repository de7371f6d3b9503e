SELECT unit_id, sensor, ts, date_trunc('minute', ts) AS "minute" FROM readings
