-- The finite readings, with their sensor type and nearest minute.
SELECT *,
       CASE WHEN sensor IN ('temp1', 'temp2') THEN 'temp'
            WHEN sensor IN ('ph1', 'ph2') THEN 'ph' END AS sensor_type,
       date_trunc('minute', ts + INTERVAL 30 SECOND) AS date
FROM readings
WHERE isfinite(value)
