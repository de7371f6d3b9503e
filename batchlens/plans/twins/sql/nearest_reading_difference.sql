-- uses: finite_readings
WITH seconds AS (SELECT * FROM finite_readings WHERE sensor IN ('temp2', 'ph2')),
firsts AS (
  SELECT *, date + unnest([-1, 0, 1]) * INTERVAL 1 MINUTE AS near_date
  FROM finite_readings WHERE sensor IN ('temp1', 'ph1'))
SELECT b.unit_id, b.sensor_type, b.ts, a.ts AS partner_ts,
       (epoch_us(b.ts) - epoch_us(a.ts)) / 1e6 AS offset_seconds, b.value - a.value AS difference
FROM seconds b
LEFT JOIN firsts a
  ON a.unit_id = b.unit_id AND a.sensor_type = b.sensor_type AND a.near_date = b.date
 AND a.ts BETWEEN b.ts - INTERVAL 60 SECOND AND b.ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY b.unit_id, b.sensor, b.ts
                           ORDER BY abs(offset_seconds), a.ts) = 1
