-- The feed's messages that hold a reading, without copies.
SELECT DISTINCT *,
       rtrim(sensor, '12') AS sensor_type,
       date_trunc('minute', ts + INTERVAL 30 SECOND) AS date,
       received_at BETWEEN ts AND ts + INTERVAL 60 MINUTE AS is_live
FROM reading_feed
WHERE unit_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
  AND sensor IN ('temp1', 'temp2', 'ph1', 'ph2')
