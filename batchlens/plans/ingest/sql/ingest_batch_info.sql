-- uses: well_formed_lines
SELECT (SELECT coalesce(max(id), 0) FROM batch_info) + place AS id,
       unit_id, start_date, end_date, label AS batch_id, file_id
FROM well_formed_lines
WHERE target = 'batch_info'
