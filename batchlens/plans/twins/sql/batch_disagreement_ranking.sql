-- uses: owned_readings
WITH minutes AS (
  SELECT unit_id, batch_id, sensor_type, date,
         avg(value) FILTER (sensor LIKE '%2') - avg(value) FILTER (sensor LIKE '%1') AS d
  FROM owned_readings
  WHERE sensor_type IS NOT NULL
  GROUP BY 1, 2, 3, 4),
batches AS (
  SELECT unit_id, batch_id, sensor_type, count(*) AS minute_count, avg(d) AS mean_difference,
         sqrt(avg(d * d)) AS rms_difference, max(abs(d)) AS max_abs_difference,
         count(*) FILTER (abs(d) > if(sensor_type = 'temp', 0.6, 0.1)) AS minutes_over
  FROM minutes
  WHERE d IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT *, rank() OVER (PARTITION BY sensor_type ORDER BY minutes_over DESC) AS worst_rank
FROM batches
