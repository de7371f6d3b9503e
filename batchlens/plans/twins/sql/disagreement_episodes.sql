-- uses: phase_differences
WITH flagged AS (
  SELECT *, abs(difference) > if(sensor_type = 'temp', 0.6, 0.1) AS is_over FROM phase_differences),
linked AS (
  SELECT *, is_over AND lag(is_over) OVER series
            AND date <= lag(date) OVER series + INTERVAL 3 MINUTE AS continues
  FROM flagged
  WINDOW series AS (PARTITION BY phase_id, sensor_type ORDER BY date)),
numbered AS (
  SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY phase_id, sensor_type ORDER BY date) AS run
  FROM linked)
SELECT phase_id, sensor_type, min(date) AS first_date, unit_id, max(date) AS last_date,
       count(*) AS minute_count, max(abs(difference)) AS max_abs_difference
FROM numbered
GROUP BY phase_id, sensor_type, unit_id, run
HAVING count(*) >= 5
