-- uses: batch_means
WITH points AS (
  SELECT unit_id, batch_id, sensor, product, row_number() OVER in_order AS sequence_no,
         mean AS mean_value, abs(mean - lag(mean) OVER in_order) AS moving_range
  FROM batch_means
  WINDOW in_order AS (PARTITION BY product, sensor ORDER BY first_ts, unit_id, batch_id)),
limits AS (
  SELECT product, sensor, avg(mean_value) AS centre,
         avg(mean_value) - 2.66 * avg(moving_range) AS lower_limit,
         avg(mean_value) + 2.66 * avg(moving_range) AS upper_limit
  FROM points
  GROUP BY 1, 2)
SELECT *, coalesce(mean_value NOT BETWEEN lower_limit AND upper_limit, false) AS out_of_control
FROM points JOIN limits USING (product, sensor)
