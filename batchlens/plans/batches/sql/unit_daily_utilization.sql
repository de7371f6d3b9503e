WITH clipped AS (
  SELECT unit_id, greatest(start_date, first_ts) AS opens, least(end_date, last_ts) AS closes,
         CASE WHEN batch_id IS NULL OR batch_id = 'NaN' THEN 3
              WHEN batch_id LIKE 'TEST%' THEN 2 ELSE 1 END AS activity
  FROM batch_info
  JOIN (SELECT unit_id, min(ts) AS first_ts, max(ts) AS last_ts FROM readings GROUP BY ALL)
    USING (unit_id)
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND opens < closes),
instants AS (
  SELECT DISTINCT unit_id,
         unnest([opens, closes] || generate_series(opens::DATE::TIMESTAMP, closes, INTERVAL 1 DAY))
           AS instant
  FROM clipped),
pieces AS (
  SELECT *, lead(instant) OVER (PARTITION BY unit_id ORDER BY instant) AS until FROM instants),
covered AS (
  SELECT p.unit_id, instant, epoch_us(until) - epoch_us(instant) AS micros,
         min(activity) AS activity
  FROM pieces p
  JOIN clipped c ON c.unit_id = p.unit_id AND c.opens <= p.instant AND p.until <= c.closes
  GROUP BY 1, 2, 3)
SELECT unit_id, instant::DATE AS calendar_day,
       coalesce(sum(micros) FILTER (activity = 1), 0) / 1e6 AS production_seconds,
       coalesce(sum(micros) FILTER (activity = 2), 0) / 1e6 AS test_seconds,
       coalesce(sum(micros) FILTER (activity = 3), 0) / 1e6 AS idle_seconds
FROM covered
GROUP BY 1, 2
