-- uses: usable_messages
WITH minutes AS (
  SELECT unit_id, sensor_type, date, if(sensor_type = 'temp', 0.6, 0.1) AS tolerance,
         abs(avg(value) FILTER (sensor LIKE '%2') - avg(value) FILTER (sensor LIKE '%1')) AS size
  FROM usable_messages
  WHERE is_live
  GROUP BY 1, 2, 3, 4),
until_calm AS (
  SELECT *, min(date) FILTER (size < tolerance / 2)
              OVER (PARTITION BY unit_id, sensor_type ORDER BY date DESC) AS cleared_at
  FROM minutes)
SELECT unit_id, sensor_type, min(date) AS raised_at, cleared_at, max(size) AS max_abs_difference
FROM until_calm
WHERE size > tolerance
GROUP BY ALL
