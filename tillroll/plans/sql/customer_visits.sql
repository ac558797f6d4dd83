WITH lines AS (
    SELECT DISTINCT * FROM retail_transactions WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN LAG(created_at) OVER w IS NULL
                     OR created_at > LAG(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM lines WINDOW w AS (PARTITION BY customer_id, store_id ORDER BY created_at)
),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY customer_id, store_id ORDER BY created_at
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
    FROM flagged
)
SELECT customer_id, store_id, MIN(created_at) AS visit_start, MAX(created_at) AS visit_end,
       COUNT(*) AS lines, COUNT(DISTINCT product_id) AS products
FROM numbered GROUP BY customer_id, store_id, visit_no
