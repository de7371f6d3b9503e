-- uses: phase_readings
WITH sided AS (
  SELECT *, CASE WHEN value < if(sensor_type = 'temp', 29, 5.9) THEN 'low'
                 WHEN value > if(sensor_type = 'temp', 39, 7.5) THEN 'high' END AS side
  FROM phase_readings
  WHERE batch_phase = 'cultivation' AND sensor_type IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY phase_id, sensor ORDER BY ts)
            - row_number() OVER (PARTITION BY phase_id, sensor, side ORDER BY ts) AS run
  FROM sided)
SELECT phase_id, sensor, min(ts) AS start_ts, unit_id, max(ts) AS end_ts, side,
       count(*) AS reading_count, if(side = 'low', min(value), max(value)) AS peak_value
FROM numbered
WHERE side IS NOT NULL
GROUP BY phase_id, sensor, unit_id, side, run
