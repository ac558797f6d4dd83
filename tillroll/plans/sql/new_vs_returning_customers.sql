WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
firsts AS (SELECT customer_id, MIN(created_date) AS first_day FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT f.created_date AS date,
       COUNT(DISTINCT f.customer_id) AS buyers,
       COUNT(DISTINCT f.customer_id) FILTER (WHERE fi.first_day = f.created_date) AS new_buyers,
       COUNT(DISTINCT f.customer_id) - COUNT(DISTINCT f.customer_id) FILTER (WHERE fi.first_day = f.created_date)
         AS returning_buyers,
       COUNT(*) FILTER (WHERE f.customer_id IS NULL) AS guest_rows
FROM fact f LEFT JOIN firsts fi ON f.customer_id = fi.customer_id
GROUP BY f.created_date
