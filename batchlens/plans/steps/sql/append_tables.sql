-- uses: loaded_lines
SELECT table_name, unit_id, count(*) AS row_count, count(file_id) AS added_count,
       max(time) AS latest_time
FROM (SELECT target AS table_name, unit_id, file_id, coalesce(ts, start_date) AS time
      FROM loaded_lines
      UNION ALL SELECT 'readings', unit_id, NULL, ts FROM readings
      UNION ALL SELECT 'batch_info', unit_id, NULL, start_date FROM batch_info
      UNION ALL SELECT 'batch_phase', unit_id, NULL, start_date FROM batch_phase)
GROUP BY ALL
