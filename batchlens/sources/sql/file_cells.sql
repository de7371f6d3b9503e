-- uses: routed_files
-- Every needed cell of the files with a full header: its text, typed value and problem.
WITH lines AS (
  SELECT file_id, header, needed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
  FROM routed_files
  WHERE list_has_all(header, needed)),
raw AS (
  SELECT file_id, line_no, column_name,
         string_split(line, chr(9))[list_position(header, column_name)] AS raw_cell
  FROM (SELECT *, unnest(needed) AS column_name FROM lines WHERE line_no > 1 AND line <> '')),
typed AS (
  SELECT file_id, line_no, column_name,
         CASE WHEN raw_cell NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
                                    'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND',
                                    '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN raw_cell END AS cell,
         CASE WHEN regexp_full_match(raw_cell,
                     '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                   AND raw_cell NOT LIKE '0000%'
              THEN try_cast(raw_cell AS TIMESTAMP) END AS as_time,
         CASE WHEN regexp_full_match(raw_cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(raw_cell AS DOUBLE) END AS as_number
  FROM raw)
SELECT *,
       CASE WHEN cell IS NULL THEN if(column_name = 'timestamp', 'missing', NULL)
            WHEN column_name IN ('timestamp', 'StartDate', 'EndDate') AND as_time IS NULL
              THEN 'bad_time'
            WHEN column_name = 'value' AND as_number IS NULL THEN 'bad_number'
            WHEN column_name = 'BatchID' AND length(cell) > 10 THEN 'too_long' END AS problem
FROM typed
