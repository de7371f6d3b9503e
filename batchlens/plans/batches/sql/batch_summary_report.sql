-- uses: join_sensor_averages
SELECT * REPLACE (
  printf('%d days %02d:%02d:%02d', batch_duration // 86400, batch_duration % 86400 // 3600,
         batch_duration % 3600 // 60, batch_duration % 60) AS batch_duration)
FROM join_sensor_averages
