WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
as_of AS (SELECT MAX(created_date) AS d FROM fact),
last AS (SELECT customer_id, MAX(created_date) AS last_purchase_date FROM fact GROUP BY customer_id)
SELECT c.customer_id, l.last_purchase_date,
       CAST(date_diff('day', l.last_purchase_date, (SELECT d FROM as_of)) AS INTEGER) AS days_inactive
FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN last l ON c.customer_id = l.customer_id
WHERE l.last_purchase_date IS NULL OR l.last_purchase_date <= (SELECT d FROM as_of) - INTERVAL 14 DAY
