-- uses: paired_readings
SELECT unit_id, batch_id, micros // 1000000 AS batch_duration,
       CASE WHEN NOT isnan(avg(value)) THEN avg(value) END AS avg_temp1
FROM paired_readings
WHERE sensor = 'temp1'
GROUP BY unit_id, batch_id, micros
