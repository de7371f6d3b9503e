-- uses: join_difference_series
SELECT unit_id, batch_id, 1 AS panel, 'PH2 - PH1' AS series, date, ph_difference AS value
FROM join_difference_series
UNION ALL
SELECT unit_id, batch_id, 2, 'Temp2 - Temp1', date, temp_difference
FROM join_difference_series
