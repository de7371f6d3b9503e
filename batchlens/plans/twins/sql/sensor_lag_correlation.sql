-- uses: twin_means
SELECT a.unit_id, a.sensor_type, lag_minutes, count(*) AS pair_count,
       CASE WHEN min(a.value1) < max(a.value1) AND min(b.value2) < max(b.value2)
            THEN corr(a.value1, b.value2) END AS correlation
FROM (SELECT *, unnest(generate_series(-5, 5))::INTEGER AS lag_minutes FROM twin_means) a
JOIN twin_means b
  ON b.unit_id = a.unit_id AND b.sensor_type = a.sensor_type
 AND b.date = a.date + lag_minutes * INTERVAL 1 MINUTE
WHERE a.value1 IS NOT NULL AND b.value2 IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 10
