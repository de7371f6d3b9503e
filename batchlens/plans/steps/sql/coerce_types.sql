-- uses: file_cells
SELECT file_id, line_no, t.cell AS ts_cell, t.as_time AS ts, v.cell AS value_cell,
       v.as_number AS value, t.problem IS DISTINCT FROM 'bad_time' AND v.problem IS NULL AS converts
FROM file_cells t JOIN file_cells v USING (file_id, line_no)
WHERE t.column_name = 'timestamp' AND v.column_name = 'value'
