-- uses: usable_messages
WITH linked AS (
  SELECT *, ts <= lag(ts) OVER (PARTITION BY unit_id, sensor ORDER BY ts) + INTERVAL 180 SECOND
              AS continues
  FROM (SELECT DISTINCT unit_id, sensor, ts FROM usable_messages WHERE is_live)),
numbered AS (
  SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY unit_id, sensor ORDER BY ts) AS run
  FROM linked)
SELECT unit_id, sensor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS reading_count
FROM numbered
GROUP BY unit_id, sensor, run
