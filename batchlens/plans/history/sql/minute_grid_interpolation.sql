-- uses: finite_readings
WITH steps AS (
  SELECT *, lead(ts) OVER series AS next_ts, lead(value) OVER series AS next_value
  FROM finite_readings
  WINDOW series AS (PARTITION BY unit_id, sensor ORDER BY ts)
  QUALIFY next_ts <= ts + INTERVAL 10 MINUTE),
grid AS (
  SELECT *, unnest(range(date_trunc('minute', ts) + INTERVAL 1 MINUTE, next_ts, INTERVAL 1 MINUTE))
              AS grid_ts
  FROM steps)
SELECT unit_id, sensor, grid_ts,
       value + (next_value - value) * (epoch_us(grid_ts) - epoch_us(ts))
               / (epoch_us(next_ts) - epoch_us(ts)) AS linear_value,
       value AS held_value, (epoch_us(grid_ts) - epoch_us(ts)) / 1e6 AS age_seconds
FROM grid
UNION ALL
SELECT unit_id, sensor, ts, value, value, 0 FROM finite_readings WHERE ts = date_trunc('minute', ts)
