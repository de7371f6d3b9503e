SELECT unit_id, start_date AS "StartDate", end_date AS "EndDate", batch_id AS "BatchID"
FROM batch_info
