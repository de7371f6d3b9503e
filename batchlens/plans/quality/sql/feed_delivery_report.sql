-- uses: usable_messages
WITH usable AS (
  SELECT message_id, epoch_us(received_at) - epoch_us(ts) AS delay,
         value <> lag(value) OVER (PARTITION BY unit_id, sensor, ts
                                   ORDER BY received_at, message_id) AS corrects
  FROM usable_messages)
SELECT unit_id, received_at::DATE AS received_day, count(*) AS row_count,
       count(DISTINCT message_id) AS message_count,
       count(DISTINCT message_id) FILTER (delay IS NULL) AS unusable_count,
       count(DISTINCT message_id) FILTER (delay > 3600000000) AS late_count,
       count(DISTINCT message_id) FILTER (delay < 0) AS ahead_count,
       count(DISTINCT message_id) FILTER (corrects) AS corrected_count,
       max(delay) / 1e6 AS max_delay_seconds
FROM reading_feed LEFT JOIN usable USING (message_id)
GROUP BY 1, 2
