-- uses: minute_differences
WITH placed AS (
  SELECT *, 1300 * date_diff('minute', min(date) OVER series, date)
            // (date_diff('minute', min(date) OVER series, max(date) OVER series) + 1) AS place
  FROM minute_differences
  WINDOW series AS (PARTITION BY unit_id, sensor_type))
SELECT unit_id, sensor_type, place::INTEGER AS pixel, count(*) AS point_count,
       min(date) AS first_date, arg_min(difference, date) AS first_difference,
       arg_max(difference, date) AS last_difference, min(difference) AS min_difference,
       max(difference) AS max_difference
FROM placed
GROUP BY ALL
