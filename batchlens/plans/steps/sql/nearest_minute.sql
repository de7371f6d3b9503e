SELECT unit_id, sensor, ts, date_trunc('minute', ts + INTERVAL 30 SECOND) AS date FROM readings
