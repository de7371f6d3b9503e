-- uses: batch_curves
WITH deviations AS (
  SELECT *, value - avg(value) OVER peers AS deviation
  FROM batch_curves
  WINDOW peers AS (PARTITION BY product, sensor, elapsed_minute
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
  QUALIFY count(value) OVER peers >= 2)
SELECT unit_id, batch_id, sensor, count(*) AS minutes_compared,
       sqrt(avg(deviation * deviation)) AS rms_deviation, max(abs(deviation)) AS max_deviation
FROM deviations
GROUP BY 1, 2, 3
