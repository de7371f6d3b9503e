-- uses: paired_readings
WITH averages AS (
  SELECT unit_id, batch_id, micros, sensor,
         CASE WHEN isfinite(avg(value)) OR isinf(avg(value)) THEN avg(value) END AS mean
  FROM paired_readings
  GROUP BY 1, 2, 3, 4)
SELECT unit_id, batch_id, a.micros // 1000000 AS batch_duration,
       a.mean AS avg_temp1, b.mean AS avg_temp2, c.mean AS avg_ph1, d.mean AS avg_ph2
FROM averages a
JOIN averages b USING (unit_id, batch_id)
JOIN averages c USING (unit_id, batch_id)
JOIN averages d USING (unit_id, batch_id)
WHERE a.sensor = 'temp1' AND b.sensor = 'temp2' AND c.sensor = 'ph1' AND d.sensor = 'ph2'
