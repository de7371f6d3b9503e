-- Every batch row with each cultivation phase that starts inside it.
SELECT b.id, p.id AS phase_id, b.unit_id, b.batch_id, p.start_date, p.end_date,
       coalesce(b.batch_id <> 'NaN' AND b.batch_id NOT LIKE 'TEST%', false) AS is_production
FROM batch_info b
JOIN batch_phase p ON p.unit_id = b.unit_id AND p.start_date BETWEEN b.start_date AND b.end_date
WHERE p.batch_phase = 'cultivation'
