SELECT p.id AS phase_id, b.id AS batch_row_id, p.unit_id, b.batch_id, p.batch_phase,
       (epoch_us(p.end_date) - epoch_us(p.start_date)) // 1000000 AS duration_seconds,
       count(b.id) OVER (PARTITION BY p.id) AS batch_matches,
       p.end_date > b.end_date AS overruns
FROM batch_phase p
LEFT JOIN batch_info b ON b.unit_id = p.unit_id AND p.start_date BETWEEN b.start_date AND b.end_date
