-- uses: paired_readings
SELECT unit_id, batch_id, micros // 1000000 AS batch_duration, sensor, count(*) AS reading_count,
       CASE WHEN isfinite(avg(value)) OR isinf(avg(value)) THEN avg(value) END AS avg_value,
       CASE WHEN bool_and(isfinite(value) OR isinf(value)) THEN max(value) END AS max_value,
       CASE WHEN isfinite(sum(value)) OR isinf(sum(value)) THEN sum(value) END AS sum_value
FROM paired_readings
GROUP BY 1, 2, 3, 4
