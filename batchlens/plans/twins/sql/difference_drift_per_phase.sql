-- uses: phase_differences
SELECT phase_id, sensor_type, unit_id, count(*) AS minute_count,
       regr_slope(difference, hours) AS drift_per_hour,
       regr_intercept(difference, hours) AS start_difference,
       CASE WHEN min(difference) < max(difference) THEN regr_r2(difference, hours) END AS r_squared
FROM (SELECT *, (epoch_us(date) - epoch_us(start_date)) / 3.6e9 AS hours FROM phase_differences)
GROUP BY 1, 2, 3
HAVING count(*) >= 10
