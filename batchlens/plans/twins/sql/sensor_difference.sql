-- uses: cultivation_windows, twin_pairs
SELECT w.id, w.unit_id, w.batch_id, p.sensor_type, p.date, p.difference
FROM cultivation_windows w
JOIN twin_pairs p ON p.unit_id = w.unit_id AND p.ts2 BETWEEN w.start_date AND w.end_date
