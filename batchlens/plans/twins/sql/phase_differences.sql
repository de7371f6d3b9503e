-- uses: phase_readings
SELECT phase_id, unit_id, start_date, sensor_type, date,
       avg(value) FILTER (sensor LIKE '%2') - avg(value) FILTER (sensor LIKE '%1') AS difference
FROM phase_readings
WHERE batch_phase = 'cultivation' AND sensor_type IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING difference IS NOT NULL
