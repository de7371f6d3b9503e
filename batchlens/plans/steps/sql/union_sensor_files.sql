-- uses: well_formed_lines
SELECT unit_id, sensor, ts, value, file_id FROM well_formed_lines WHERE target = 'readings'
