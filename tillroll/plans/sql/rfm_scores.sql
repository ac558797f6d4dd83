WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
buyer AS (SELECT * FROM fact WHERE customer_id IS NOT NULL),
per_customer AS (
    SELECT customer_id, MAX(created_date) AS last_date, COUNT(*) AS frequency,
           COALESCE(CAST(SUM(total_amount) AS DOUBLE), 0) AS monetary
    FROM buyer GROUP BY customer_id
),
scored AS (
    SELECT *, CAST(date_diff('day', last_date, (SELECT MAX(last_date) FROM per_customer) + INTERVAL 1 DAY) AS INTEGER)
                AS recency_days,
           COUNT(*) OVER () AS n
    FROM per_customer
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5.0 * (RANK() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5.0 * (RANK() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5.0 * (RANK() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM scored
