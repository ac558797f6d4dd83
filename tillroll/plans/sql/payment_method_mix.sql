WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
g AS (
    SELECT store_id, created_date AS date, lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS payment_method,
           COUNT(*) AS rows, CAST(SUM(total_amount) AS DOUBLE) AS sales
    FROM fact GROUP BY ALL
)
SELECT store_id, date, payment_method, rows, sales,
       CAST(rows AS DOUBLE) / SUM(rows) OVER (PARTITION BY store_id, date) AS share_of_rows
FROM g
