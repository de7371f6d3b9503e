-- uses: usable_messages
WITH firsts AS (
  SELECT unit_id, sensor, sensor_type, ts, date, arg_min(value, (received_at, message_id)) AS value
  FROM usable_messages
  WHERE is_live
  GROUP BY ALL)
SELECT unit_id, sensor_type, a.ts AS ts1, b.ts AS ts2, date, b.value - a.value AS difference
FROM firsts a JOIN firsts b USING (unit_id, sensor_type, date)
WHERE a.sensor < b.sensor
