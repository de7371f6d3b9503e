-- uses: file_lines
SELECT unit_id, sensor, ts, value, file_id
FROM file_lines ANTI JOIN readings USING (unit_id, sensor, ts)
WHERE sensor IS NOT NULL AND len(problems) = 0
QUALIFY row_number() OVER (PARTITION BY unit_id, sensor, ts
                           ORDER BY arrived_at, file_id, line_no) = 1
