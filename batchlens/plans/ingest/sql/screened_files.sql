-- uses: routed_files, file_lines
-- Each file's status by the rules that need no other file.
WITH found AS (
  SELECT file_id, count(*) AS line_count, flatten(list(problems)) AS problems,
         count(ts) > count(DISTINCT ts) AS repeats
  FROM file_lines
  GROUP BY 1)
SELECT file_id, unit_id, arrived_at, target, sensor, coalesce(line_count, 0) AS line_count,
       CASE WHEN target IS NULL THEN 'ignored'
            WHEN target = 'readings' AND sensor IS NULL THEN 'unknown_sensor'
            WHEN NOT list_has_all(header, needed) THEN 'bad_header'
            WHEN list_has_any(problems, ['bad_time', 'bad_number']) THEN 'bad_cell'
            WHEN list_contains(problems, 'missing') THEN 'missing_timestamp'
            WHEN list_contains(problems, 'too_long') THEN 'id_too_long'
            WHEN repeats THEN 'repeated_key'
            ELSE 'loaded' END AS status
FROM routed_files LEFT JOIN found USING (file_id)
