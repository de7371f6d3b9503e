-- uses: cultivation_windows, usable_messages
WITH all_readings AS (
  SELECT unit_id, sensor, ts, value, false AS is_added FROM readings WHERE isfinite(value)
  UNION ALL
  SELECT unit_id, sensor, ts, arg_max(value, (received_at, message_id)), true
  FROM usable_messages ANTI JOIN readings USING (unit_id, sensor, ts)
  GROUP BY 1, 2, 3),
owned AS (
  SELECT DISTINCT w.batch_id, r.*
  FROM cultivation_windows w
  JOIN all_readings r ON r.unit_id = w.unit_id AND r.ts BETWEEN w.start_date AND w.end_date
  WHERE w.is_production)
SELECT unit_id, batch_id, sensor, count(*) AS reading_count, avg(value) AS mean_value,
       count(*) FILTER (is_added) AS added_count
FROM owned
GROUP BY ALL
