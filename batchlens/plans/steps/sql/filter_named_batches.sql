SELECT * FROM batch_info WHERE batch_id <> 'NaN'
