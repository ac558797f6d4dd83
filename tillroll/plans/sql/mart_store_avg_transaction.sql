WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
ds AS (SELECT DISTINCT store_id, store_name FROM stores)
SELECT f.store_id, ds.store_name, f.created_date AS date, CAST(SUM(f.total_amount) AS DOUBLE) / NULLIF(COUNT(f.total_amount), 0) AS avg_transaction
FROM fact f LEFT JOIN ds ON f.store_id = ds.store_id
GROUP BY f.store_id, ds.store_name, f.created_date
