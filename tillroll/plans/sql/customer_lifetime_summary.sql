WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
buyer AS (SELECT * FROM fact WHERE customer_id IS NOT NULL)
SELECT b.customer_id, MIN(created_at) AS first_purchase_at, MAX(created_at) AS last_purchase_at,
       COUNT(*) AS transactions, COALESCE(CAST(SUM(total_amount) AS DOUBLE), 0) AS total_spent,
       COUNT(DISTINCT store_id) AS stores,
       b.customer_id IN (SELECT customer_id FROM customers) AS known_customer
FROM buyer b GROUP BY b.customer_id
