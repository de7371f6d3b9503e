SELECT * FROM batch_phase p WHERE p.batch_phase = 'cultivation'
