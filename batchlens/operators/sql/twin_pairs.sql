-- Every pair of twin readings with the same nearest minute, NaN included.
SELECT a.unit_id, rtrim(a.sensor, '1') AS sensor_type,
       date_trunc('minute', a.ts + INTERVAL 30 SECOND) AS date,
       a.ts AS ts1, b.ts AS ts2, a.value AS value1, b.value AS value2,
       CASE WHEN isfinite(b.value - a.value) OR isinf(b.value - a.value)
            THEN b.value - a.value END AS difference
FROM readings a
JOIN readings b
  ON b.unit_id = a.unit_id AND b.sensor = replace(a.sensor, '1', '2')
 AND date_trunc('minute', b.ts + INTERVAL 30 SECOND) = date_trunc('minute', a.ts + INTERVAL 30 SECOND)
WHERE a.sensor IN ('temp1', 'ph1')
