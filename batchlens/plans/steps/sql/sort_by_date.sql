-- uses: semi_join_production
SELECT * FROM semi_join_production ORDER BY unit_id, batch_id, date
