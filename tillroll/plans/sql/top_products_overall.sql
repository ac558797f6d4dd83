WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
),
per_product AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_amount) AS DOUBLE) AS revenue
    FROM fact GROUP BY product_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, units, revenue
FROM per_product
ORDER BY units DESC NULLS LAST, product_id
LIMIT 10
