-- uses: owned_readings
SELECT unit_id, batch_id, sensor, product, avg(value) AS mean, min(ts) AS first_ts
FROM owned_readings
GROUP BY ALL
