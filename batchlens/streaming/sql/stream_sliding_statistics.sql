-- uses: usable_messages
SELECT unit_id, sensor, window_start, count(*) AS reading_count, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - unnest([0, 5, 10]) * INTERVAL 1 MINUTE
                  AS window_start
      FROM (SELECT DISTINCT unit_id, sensor, ts, value FROM usable_messages WHERE is_live))
GROUP BY ALL
