-- uses: cultivation_windows, paired_readings
WITH batches AS (
  SELECT unit_id, batch_id, coalesce(bool_or(start_date <= end_date), false) AS is_sound
  FROM batch_info
  WHERE batch_id <> 'NaN' AND batch_id NOT LIKE 'TEST%'
  GROUP BY 1, 2),
logged AS (
  SELECT unit_id, batch_id, list(DISTINCT sensor) AS sensors FROM paired_readings GROUP BY ALL),
lacking AS (
  SELECT *, [s FOR s IN ['temp1', 'temp2', 'ph1', 'ph2']
             IF NOT list_contains(coalesce(sensors, []), s)] AS missing
  FROM batches LEFT JOIN logged USING (unit_id, batch_id))
SELECT unit_id, batch_id,
       CASE WHEN NOT is_sound THEN 'bad_interval'
            WHEN NOT EXISTS (FROM cultivation_windows w
                             WHERE w.unit_id = l.unit_id AND w.batch_id = l.batch_id)
              THEN 'no_cultivation'
            WHEN len(missing) = 4 THEN 'no_readings'
            ELSE 'missing_sensor' END AS reason,
       array_to_string(missing, ',') AS missing_sensors
FROM lacking l
WHERE len(missing) > 0
