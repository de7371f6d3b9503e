-- uses: routed_files
SELECT file_id, file_name, sensor FROM routed_files WHERE target = 'readings'
