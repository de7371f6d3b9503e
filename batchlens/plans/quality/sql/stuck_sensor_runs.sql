-- uses: finite_readings
WITH linked AS (
  SELECT *, value = lag(value) OVER series
            AND ts <= lag(ts) OVER series + INTERVAL 10 MINUTE AS continues
  FROM finite_readings
  WINDOW series AS (PARTITION BY unit_id, sensor ORDER BY ts)),
numbered AS (
  SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY unit_id, sensor ORDER BY ts) AS run
  FROM linked)
SELECT unit_id, sensor, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count,
       min(value) AS stuck_value
FROM numbered
GROUP BY unit_id, sensor, run
HAVING count(*) >= 10
