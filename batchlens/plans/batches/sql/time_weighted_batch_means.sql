-- uses: owned_readings
WITH weighted AS (
  SELECT *, least(epoch_us(lead(ts, 1, ts) OVER series) - epoch_us(ts), 300000000) / 1e6 AS weight
  FROM owned_readings
  WINDOW series AS (PARTITION BY unit_id, batch_id, sensor ORDER BY ts))
SELECT unit_id, batch_id, sensor, sum(weight) AS covered_seconds,
       sum(weight * value) / nullif(sum(weight), 0) AS weighted_mean, avg(value) AS plain_mean
FROM weighted
GROUP BY 1, 2, 3
