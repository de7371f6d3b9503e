-- uses: file_lines
SELECT file_id, line_no, start_date, end_date, label AS batch_id
FROM file_lines
WHERE target = 'batch_info'
