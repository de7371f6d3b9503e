-- uses: sensor_difference
SELECT unit_id, batch_id, date, t.difference AS temp_difference, p.difference AS ph_difference
FROM sensor_difference t
JOIN sensor_difference p USING (unit_id, batch_id, date)
WHERE t.sensor_type = 'temp' AND p.sensor_type = 'ph'
