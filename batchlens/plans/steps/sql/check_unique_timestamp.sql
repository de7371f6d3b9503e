-- uses: file_fates
SELECT file_id, status FROM file_fates WHERE status IN ('repeated_key', 'key_exists')
