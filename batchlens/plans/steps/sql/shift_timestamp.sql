SELECT unit_id, sensor, ts, ts + INTERVAL 30 SECOND AS shifted_ts FROM readings
