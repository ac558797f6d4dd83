WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
per_product AS (
    SELECT store_id, created_date AS date, product_id, CAST(SUM(quantity) AS BIGINT) AS units
    FROM fact GROUP BY store_id, created_date, product_id
),
top AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, date ORDER BY units DESC NULLS LAST, product_id) AS rn
    FROM per_product
),
totals AS (
    SELECT store_id, created_date AS date, CAST(SUM(total_amount) AS DOUBLE) AS total_sales,
           COUNT(*) AS transaction_count,
           CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS avg_transaction
    FROM fact GROUP BY store_id, created_date
)
SELECT a.store_id, a.date, a.total_sales, a.transaction_count, a.avg_transaction,
       t.product_id AS top_product_id, t.units AS top_units
FROM totals a JOIN top t ON a.store_id IS NOT DISTINCT FROM t.store_id AND a.date = t.date AND t.rn = 1
