-- uses: owned_readings
WITH RECURSIVE clipping AS (
  SELECT unit_id, batch_id, sensor, list(value) AS kept, 0 AS rounds
  FROM owned_readings
  GROUP BY 1, 2, 3
  UNION ALL
  SELECT unit_id, batch_id, sensor, inside, rounds + 1
  FROM (SELECT *, [v FOR v IN kept IF abs(v - mean) <= 3.0000000003 * spread] AS inside
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM clipping))
  WHERE spread > 0 AND len(inside) < len(kept))
SELECT unit_id, batch_id, sensor, min(len(kept)) AS kept_count,
       max(len(kept)) - min(len(kept)) AS dropped_count,
       arg_max(list_avg(kept), rounds) AS clipped_mean, max(rounds) AS rounds
FROM clipping
GROUP BY 1, 2, 3
