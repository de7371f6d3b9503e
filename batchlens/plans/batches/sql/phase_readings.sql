-- uses: finite_readings
SELECT p.id AS phase_id, p.batch_phase, p.start_date, r.*
FROM batch_phase p
JOIN finite_readings r ON r.unit_id = p.unit_id AND r.ts BETWEEN p.start_date AND p.end_date
