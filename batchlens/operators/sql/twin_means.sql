-- uses: finite_readings
SELECT unit_id, sensor_type, date,
       avg(value) FILTER (sensor LIKE '%1') AS value1,
       avg(value) FILTER (sensor LIKE '%2') AS value2
FROM finite_readings
WHERE sensor_type IS NOT NULL
GROUP BY ALL
