-- uses: finite_readings
WITH gaps AS (
  SELECT unit_id, sensor, lag(ts) OVER (PARTITION BY unit_id, sensor ORDER BY ts) AS gap_start,
         ts AS gap_end
  FROM finite_readings
  QUALIFY gap_end > gap_start + INTERVAL 180 SECOND)
SELECT g.*, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       count(r.ts) AS other_readings
FROM gaps g
LEFT JOIN finite_readings r
  ON r.unit_id = g.unit_id AND r.sensor <> g.sensor
 AND r.ts > gap_start + INTERVAL 30 SECOND AND r.ts < gap_end - INTERVAL 30 SECOND
GROUP BY ALL
