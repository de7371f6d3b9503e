-- uses: cultivation_windows
-- A reading once per pairing of a production batch row and a phase around it.
SELECT w.batch_id, epoch_us(w.end_date) - epoch_us(w.start_date) AS micros, r.*
FROM cultivation_windows w
JOIN readings r ON r.unit_id = w.unit_id AND r.ts BETWEEN w.start_date AND w.end_date
WHERE w.is_production
