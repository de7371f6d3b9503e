-- uses: phase_readings
SELECT phase_id, sensor, count(*) AS reading_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, median(value) AS median_value,
       max(value) AS max_value, arg_min(value, ts) AS opening_value,
       arg_max(value, ts) AS closing_value
FROM phase_readings
GROUP BY ALL
