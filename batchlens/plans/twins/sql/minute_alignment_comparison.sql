-- uses: finite_readings
WITH aligned AS (
  SELECT *, unnest(['cut', 'nearest']) AS alignment,
         unnest([date_trunc('minute', ts), date]) AS meets_at
  FROM finite_readings)
SELECT unit_id, sensor_type, alignment, count(a.ts) AS pair_count,
       count(*) - count(a.ts) AS unpaired_count,
       median((epoch_us(b.ts) - epoch_us(a.ts)) / 1e6) AS median_offset_seconds,
       avg(abs(b.value - a.value)) AS mean_abs_difference
FROM (FROM aligned WHERE sensor IN ('temp2', 'ph2')) b
LEFT JOIN (FROM aligned WHERE sensor IN ('temp1', 'ph1')) a
  USING (unit_id, sensor_type, alignment, meets_at)
GROUP BY 1, 2, 3
