SELECT grain, unit_id, sensor, period_start, count(*) AS reading_count,
       count(*) - count(finite) AS missing_count, min(finite) AS min_value,
       max(finite) AS max_value, avg(finite) AS mean_value, arg_max(finite, ts) AS closing_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite,
             unnest(['hour', 'day']) AS grain,
             unnest([date_trunc('hour', ts), ts::DATE::TIMESTAMP]) AS period_start
      FROM readings)
GROUP BY 1, 2, 3, 4
