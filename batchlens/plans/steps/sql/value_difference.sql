-- uses: twin_pairs
SELECT unit_id, sensor_type, date,
       CASE WHEN isfinite(value1) OR isinf(value1) THEN value1 END AS value1,
       CASE WHEN isfinite(value2) OR isinf(value2) THEN value2 END AS value2, difference
FROM twin_pairs
