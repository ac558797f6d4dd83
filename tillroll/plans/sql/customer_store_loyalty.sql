WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
buyer AS (SELECT * FROM fact WHERE customer_id IS NOT NULL),
per_store AS (SELECT customer_id, store_id, COUNT(*) AS rows FROM buyer GROUP BY customer_id, store_id),
fav AS (
    SELECT customer_id, store_id, rows,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY rows DESC, store_id) AS rn
    FROM per_store WHERE store_id IS NOT NULL
),
totals AS (SELECT customer_id, SUM(rows) AS all_rows, COUNT(store_id) AS stores_visited FROM per_store GROUP BY customer_id)
SELECT f.customer_id, f.store_id AS favourite_store, f.rows AS favourite_rows,
       CAST(f.rows AS DOUBLE) / t.all_rows AS share, t.stores_visited
FROM fav f JOIN totals t ON f.customer_id = t.customer_id WHERE f.rn = 1
