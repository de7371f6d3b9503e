-- uses: well_formed_lines
SELECT file_id, line_no, (SELECT coalesce(max(id), 0) FROM batch_info) + place AS id
FROM well_formed_lines
WHERE target = 'batch_info'
