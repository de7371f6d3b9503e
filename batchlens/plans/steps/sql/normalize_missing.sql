-- uses: file_cells
SELECT file_id, column_name, count(*) AS cell_count, count(*) - count(cell) AS missing_count
FROM file_cells
GROUP BY 1, 2
