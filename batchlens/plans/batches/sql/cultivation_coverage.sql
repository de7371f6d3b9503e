WITH wanted AS (
  SELECT *, unnest(['temp1', 'temp2', 'ph1', 'ph2']) AS sensor
  FROM batch_phase
  WHERE batch_phase = 'cultivation' AND start_date < end_date),
logged AS (
  SELECT w.id, w.sensor, w.start_date, w.end_date,
         count(ts) FILTER (NOT isfinite(value)) AS missing_count,
         coalesce(list(ts ORDER BY ts) FILTER (isfinite(value)), []) AS times
  FROM wanted w
  LEFT JOIN readings r
    ON r.unit_id = w.unit_id AND r.sensor = w.sensor AND r.ts BETWEEN w.start_date AND w.end_date
  GROUP BY 1, 2, 3, 4)
SELECT id AS phase_id, sensor, len(times) AS finite_count, missing_count,
       len(list_distinct([date_trunc('minute', t) FOR t IN times])) AS covered_minutes,
       covered_minutes / (date_diff('minute', start_date, end_date) + 1) AS coverage,
       list_max([epoch_us(step[2]) - epoch_us(step[1])
                 FOR step IN list_zip([start_date] || times, times || [end_date])]) / 1e6
         AS longest_silence_seconds
FROM logged
