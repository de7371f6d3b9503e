-- uses: batch_curves
SELECT product, sensor, elapsed_minute, count(*) AS batch_count, avg(value) AS mean_value,
       median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM batch_curves
GROUP BY ALL
HAVING count(*) >= 3
