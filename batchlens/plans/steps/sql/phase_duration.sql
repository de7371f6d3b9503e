SELECT id, (epoch_us(end_date) - epoch_us(start_date)) // 1000000 AS duration_seconds
FROM batch_phase
