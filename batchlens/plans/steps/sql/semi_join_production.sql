-- uses: sensor_difference, production_batch_ids
SELECT * FROM sensor_difference SEMI JOIN production_batch_ids USING (batch_id)
