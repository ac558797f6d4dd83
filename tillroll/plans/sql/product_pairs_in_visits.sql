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
),
items AS (
    SELECT DISTINCT customer_id, store_id, visit_no, product_id FROM numbered WHERE product_id IS NOT NULL
),
baskets AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, store_id, visit_no FROM items)),
item_visits AS (SELECT product_id, COUNT(*) AS k FROM items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS visits
    FROM items a JOIN items b
      ON a.customer_id = b.customer_id AND a.store_id IS NOT DISTINCT FROM b.store_id
     AND a.visit_no = b.visit_no AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id HAVING COUNT(*) >= 2
)
SELECT p.product_a, p.product_b, p.visits, CAST(p.visits AS DOUBLE) / (SELECT n FROM baskets) AS support,
       CAST(p.visits AS DOUBLE) / iv.k AS confidence_a_to_b
FROM pairs p JOIN item_visits iv ON iv.product_id = p.product_a
