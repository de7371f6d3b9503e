-- uses: coerce_types
SELECT file_id, line_no, ts_cell IS NULL AS lacks_time, value_cell IS NULL AS lacks_value
FROM coerce_types
WHERE ts_cell IS NULL OR value_cell IS NULL
