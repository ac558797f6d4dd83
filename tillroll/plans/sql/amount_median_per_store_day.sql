WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
)
SELECT store_id, created_date AS date, COUNT(total_amount) AS n,
       median(CAST(total_amount AS DOUBLE)) AS median_amount,
       CAST(MIN(total_amount) AS DOUBLE) AS min_amount, CAST(MAX(total_amount) AS DOUBLE) AS max_amount
FROM fact WHERE total_amount IS NOT NULL
GROUP BY ALL
