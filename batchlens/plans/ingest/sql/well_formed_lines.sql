-- uses: screened_files, file_lines
SELECT *, row_number() OVER (PARTITION BY target ORDER BY arrived_at, file_id, line_no) AS place
FROM file_lines
WHERE file_id IN (SELECT file_id FROM screened_files WHERE status = 'loaded')
