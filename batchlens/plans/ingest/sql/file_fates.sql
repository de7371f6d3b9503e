-- uses: screened_files, file_lines
-- The files of each series are tried one by one against the times taken so far.
WITH RECURSIVE candidates AS (
  SELECT l.file_id, l.unit_id, l.sensor, list(l.ts) AS times, count(r.ts) > 0 AS is_stored,
         row_number() OVER (PARTITION BY l.unit_id, l.sensor ORDER BY l.arrived_at, l.file_id)
           AS turn
  FROM file_lines l
  JOIN screened_files f ON f.file_id = l.file_id AND f.status = 'loaded' AND f.target = 'readings'
  LEFT JOIN readings r ON r.unit_id = l.unit_id AND r.sensor = l.sensor AND r.ts = l.ts
  GROUP BY l.file_id, l.unit_id, l.sensor, l.arrived_at),
tried AS (
  SELECT file_id, unit_id, sensor, turn, is_stored AS clashes, if(is_stored, [], times) AS taken
  FROM candidates
  WHERE turn = 1
  UNION ALL
  SELECT c.file_id, c.unit_id, c.sensor, c.turn, c.is_stored OR list_has_any(t.taken, c.times),
         if(c.is_stored OR list_has_any(t.taken, c.times), t.taken, t.taken || c.times)
  FROM tried t
  JOIN candidates c ON c.unit_id = t.unit_id AND c.sensor = t.sensor AND c.turn = t.turn + 1)
SELECT file_id, target, if(clashes, 'key_exists', f.status) AS status,
       if(f.status = 'loaded' AND clashes IS NOT TRUE, line_count, 0) AS rows_loaded
FROM screened_files f LEFT JOIN tried USING (file_id)
