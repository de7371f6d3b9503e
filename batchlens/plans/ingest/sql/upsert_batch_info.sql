-- uses: well_formed_lines
WITH versions AS (
  SELECT unit_id, start_date, end_date, label AS batch_id, 'file' AS origin, place
  FROM well_formed_lines
  WHERE target = 'batch_info'
  UNION ALL
  SELECT unit_id, start_date, end_date, nullif(batch_id, 'NaN'), 'stored', id FROM batch_info)
SELECT * EXCLUDE (place), count(*) OVER (PARTITION BY unit_id, start_date) AS versions
FROM versions
WHERE start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_id, start_date ORDER BY origin, place DESC) = 1
