-- uses: minute_differences
SELECT unit_id, sensor_type, date, difference, count(*) OVER recent AS window_count,
       avg(difference) OVER recent AS rolling_mean,
       stddev_samp(difference) OVER recent AS rolling_stddev
FROM minute_differences
WINDOW recent AS (PARTITION BY unit_id, sensor_type ORDER BY date
                  RANGE BETWEEN INTERVAL 14 MINUTE PRECEDING AND CURRENT ROW)
