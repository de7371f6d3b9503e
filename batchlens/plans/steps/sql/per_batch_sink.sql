-- uses: difference_chart_series
SELECT unit_id, batch_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM difference_chart_series
GROUP BY ALL
