-- uses: batch_means
SELECT ['product_unit', 'product', 'unit', 'fleet'][grouping(product, unit_id) + 1] AS level,
       product, unit_id, sensor, count(*) AS batch_count,
       avg(mean) AS mean_value, min(mean) AS min_value, max(mean) AS max_value
FROM batch_means
GROUP BY sensor, CUBE (product, unit_id)
