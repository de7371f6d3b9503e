WITH sound AS (
  SELECT *,
         max(end_date) OVER (PARTITION BY unit_id ORDER BY start_date, end_date, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
         id > min(id) OVER (PARTITION BY unit_id, start_date, end_date, batch_id) AS is_copy
  FROM batch_info
  WHERE start_date <= end_date)
SELECT id, unit_id,
       CASE WHEN is_copy THEN 'duplicate' WHEN start_date < reach THEN 'overlap' ELSE 'gap' END
         AS finding,
       CASE WHEN NOT is_copy
            THEN abs(epoch_us(least(reach, end_date)) - epoch_us(start_date)) / 1e6 END
         AS length_seconds
FROM sound
WHERE is_copy OR start_date <> reach
UNION ALL
SELECT id, unit_id, CASE WHEN start_date > end_date THEN 'reversed' ELSE 'null_bound' END, NULL
FROM batch_info
WHERE (start_date <= end_date) IS NOT TRUE
