WITH staged AS (SELECT product_id, COUNT(*) AS n FROM products GROUP BY product_id)
SELECT CAST(t.created_at AS DATE) AS created_date, COUNT(*) AS matched_rows,
       COUNT(*) FILTER (WHERE s.n > 1) AS affected_rows, CAST(SUM(s.n) AS BIGINT) AS fact_rows,
       CAST(SUM(s.n) AS BIGINT) - COUNT(*) AS extra_rows
FROM retail_transactions t JOIN staged s ON t.product_id = s.product_id
WHERE t.created_at IS NOT NULL
GROUP BY ALL
