-- Every inbox file with its target table, the columns that it needs, its header and its lines.
WITH named AS (
  SELECT file_id, unit_id, arrived_at, file_name,
         CASE WHEN starts_with(file_name, '400E') THEN 'readings'
              WHEN file_name IN ('batch_info.csv', 'batch_phase.csv') THEN file_name[:-5] END
           AS target,
         string_split(regexp_replace(file_name, '\.[^.]*$', ''), '_')[-1] AS suffix,
         string_split(replace(regexp_replace(file_text, '^' || chr(65279), ''),
                              chr(13) || chr(10), chr(10)), chr(10)) AS lines
  FROM inbox_files)
SELECT * EXCLUDE (suffix),
       CASE WHEN suffix IN ('Temp1', 'Temp2', 'PH1', 'PH2') THEN lower(suffix) END AS sensor,
       string_split(lines[1], chr(9)) AS header,
       CASE target WHEN 'readings' THEN ['timestamp', 'value']
                   WHEN 'batch_info' THEN ['StartDate', 'EndDate', 'BatchID']
                   WHEN 'batch_phase' THEN ['StartDate', 'EndDate', 'BatchPhase'] END AS needed
FROM named
