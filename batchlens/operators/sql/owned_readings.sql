-- uses: finite_readings, cultivation_windows
SELECT DISTINCT w.batch_id, w.batch_id[:2] AS product, r.*
FROM cultivation_windows w
JOIN finite_readings r ON r.unit_id = w.unit_id AND r.ts BETWEEN w.start_date AND w.end_date
WHERE w.is_production
