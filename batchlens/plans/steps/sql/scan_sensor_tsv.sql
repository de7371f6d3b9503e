-- uses: file_lines
SELECT file_id, line_no, ts, value FROM file_lines WHERE target = 'readings'
