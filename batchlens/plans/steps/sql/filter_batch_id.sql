SELECT * FROM batch_info WHERE batch_id = 'KV00000001'
