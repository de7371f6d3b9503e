-- uses: owned_readings
SELECT unit_id, batch_id, product, sensor,
       (epoch_us(ts) - epoch_us(first_ts) + 30000000) // 60000000 AS elapsed_minute,
       avg(value) AS value
FROM (SELECT *, min(ts) OVER (PARTITION BY unit_id, batch_id) AS first_ts FROM owned_readings)
GROUP BY ALL
