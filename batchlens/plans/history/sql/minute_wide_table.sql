-- uses: finite_readings
SELECT unit_id, date,
       avg(value) FILTER (sensor = 'temp1') AS temp1, avg(value) FILTER (sensor = 'temp2') AS temp2,
       avg(value) FILTER (sensor = 'ph1') AS ph1, avg(value) FILTER (sensor = 'ph2') AS ph2,
       temp2 - temp1 AS temp_difference, ph2 - ph1 AS ph_difference, count(*) AS reading_count
FROM finite_readings
WHERE sensor_type IS NOT NULL
GROUP BY 1, 2
