-- uses: twin_means
SELECT *, value2 - value1 AS difference
FROM twin_means
WHERE value2 - value1 IS NOT NULL
