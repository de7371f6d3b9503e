WITH batch AS (
  SELECT r.unit_id, sensor, ts, max({'start': b.start_date, 'id': b.id, 'name': b.batch_id}) AS b
  FROM readings r
  JOIN batch_info b ON b.unit_id = r.unit_id AND ts BETWEEN b.start_date AND b.end_date
  GROUP BY 1, 2, 3),
phase AS (
  SELECT r.unit_id, sensor, ts, max({'start': p.start_date, 'id': p.id, 'name': p.batch_phase}) AS p
  FROM readings r
  JOIN batch_phase p ON p.unit_id = r.unit_id AND ts BETWEEN p.start_date AND p.end_date
  GROUP BY 1, 2, 3)
SELECT unit_id, sensor, ts, CASE WHEN isfinite(value) OR isinf(value) THEN value END AS value,
       b['id'] AS batch_row_id, b['name'] AS batch_id, p['id'] AS phase_id,
       (epoch_us(ts) - epoch_us(p['start'])) // 1000000 AS seconds_in_phase,
       coalesce(p['name'] = 'cultivation', false) AS in_cultivation
FROM readings
LEFT JOIN batch USING (unit_id, sensor, ts)
LEFT JOIN phase USING (unit_id, sensor, ts)
