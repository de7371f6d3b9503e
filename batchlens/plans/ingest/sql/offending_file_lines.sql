-- uses: routed_files, file_cells
WITH checked AS (FROM routed_files WHERE target <> 'readings' OR sensor IS NOT NULL)
SELECT file_id, line_no, column_name, problem, cell
FROM file_cells SEMI JOIN checked USING (file_id)
WHERE problem IS NOT NULL
UNION ALL
SELECT file_id, 1, unnest([name FOR name IN needed IF NOT list_contains(header, name)]),
       'absent_column', NULL
FROM checked
