-- uses: well_formed_lines
SELECT unit_id, sensor, ts, value, file_id
FROM well_formed_lines
WHERE target = 'readings'
QUALIFY row_number() OVER (PARTITION BY unit_id, sensor, ts ORDER BY place DESC) = 1
