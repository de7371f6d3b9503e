-- uses: sensor_difference
SELECT id, date, difference AS ph_difference
FROM sensor_difference
WHERE batch_id = 'KV00000001' AND sensor_type = 'ph'
ORDER BY date
