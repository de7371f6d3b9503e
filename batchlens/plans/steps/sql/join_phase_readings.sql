SELECT p.id AS phase_id, r.unit_id, sensor, ts,
       CASE WHEN isfinite(value) OR isinf(value) THEN value END AS value
FROM batch_phase p
JOIN readings r ON r.unit_id = p.unit_id AND r.ts BETWEEN p.start_date AND p.end_date
