-- uses: twin_pairs
SELECT unit_id, sensor_type, date, ts1, ts2 FROM twin_pairs
