SELECT id, unit_id, batch_id
FROM batch_info
WHERE batch_id <> 'NaN' AND batch_id NOT LIKE 'TEST%'
