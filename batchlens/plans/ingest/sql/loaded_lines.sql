-- uses: file_fates, file_lines
SELECT * FROM file_lines WHERE file_id IN (SELECT file_id FROM file_fates WHERE status = 'loaded')
