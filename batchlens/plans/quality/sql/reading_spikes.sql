-- uses: finite_readings
WITH surrounded AS (
  SELECT *, list(value) OVER (PARTITION BY unit_id, sensor ORDER BY ts
                              ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around
  FROM finite_readings
  WHERE sensor_type IS NOT NULL)
SELECT unit_id, sensor, ts, value, local_median,
       list_median([abs(v - local_median) FOR v IN around]) AS local_mad
FROM (SELECT *, list_median(around) AS local_median FROM surrounded WHERE len(around) = 11)
WHERE abs(value - local_median) > greatest(6 * local_mad, if(sensor_type = 'temp', 1.2, 0.2))
