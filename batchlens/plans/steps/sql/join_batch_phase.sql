SELECT b.id AS batch_row_id, p.id AS phase_id, b.unit_id, b.batch_id, p.batch_phase
FROM batch_info b
JOIN batch_phase p ON p.unit_id = b.unit_id AND p.start_date BETWEEN b.start_date AND b.end_date
