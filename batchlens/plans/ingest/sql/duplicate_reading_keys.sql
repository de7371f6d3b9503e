-- uses: file_lines
SELECT unit_id, sensor, ts, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
       arg_min(file_id, (arrived_at, file_id)) AS first_file_id,
       count(r.value) > 0 AS already_stored
FROM file_lines LEFT JOIN readings r USING (unit_id, sensor, ts)
WHERE sensor IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2, 3
HAVING line_count > 1 OR already_stored
