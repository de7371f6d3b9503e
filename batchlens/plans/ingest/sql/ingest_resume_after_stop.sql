-- uses: append_tables
-- Stops and restarts leave no trace.
SELECT * FROM append_tables
