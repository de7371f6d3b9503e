-- uses: cultivation_windows, usable_messages
WITH latest AS (
  SELECT unit_id, sensor, ts, arg_max(value, (received_at, message_id)) AS value
  FROM usable_messages
  GROUP BY ALL),
owned AS (
  SELECT DISTINCT w.batch_id, r.*
  FROM cultivation_windows w
  JOIN latest r ON r.unit_id = w.unit_id AND r.ts BETWEEN w.start_date AND w.end_date
  WHERE w.is_production)
SELECT unit_id, batch_id, count(*) AS reading_count,
       avg(value) FILTER (sensor = 'temp1') AS avg_temp1,
       avg(value) FILTER (sensor = 'temp2') AS avg_temp2,
       avg(value) FILTER (sensor = 'ph1') AS avg_ph1,
       avg(value) FILTER (sensor = 'ph2') AS avg_ph2
FROM owned
GROUP BY ALL
