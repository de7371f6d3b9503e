-- uses: routed_files, file_cells
SELECT file_id, unit_id, arrived_at, target, sensor, line_no,
       max(as_time) FILTER (column_name = 'timestamp') AS ts,
       max(as_number) FILTER (column_name = 'value') AS value,
       max(as_time) FILTER (column_name = 'StartDate') AS start_date,
       max(as_time) FILTER (column_name = 'EndDate') AS end_date,
       max(cell) FILTER (column_name IN ('BatchID', 'BatchPhase')) AS label,
       coalesce(list(problem) FILTER (problem IS NOT NULL), []) AS problems
FROM routed_files JOIN file_cells USING (file_id)
GROUP BY 1, 2, 3, 4, 5, 6
