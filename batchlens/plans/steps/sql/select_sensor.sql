SELECT unit_id, ts, CASE WHEN isfinite(value) OR isinf(value) THEN value END AS value
FROM readings
WHERE sensor = 'temp1'
