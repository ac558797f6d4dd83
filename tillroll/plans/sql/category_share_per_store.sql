WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
g AS (
    SELECT store_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, COALESCE(CAST(SUM(total_amount) AS DOUBLE), 0) AS revenue
    FROM fact GROUP BY ALL
)
SELECT store_id, category, revenue,
       revenue / NULLIF(SUM(revenue) OVER (PARTITION BY store_id), 0) AS share
FROM g
