WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
buyer AS (SELECT * FROM fact WHERE customer_id IS NOT NULL),
weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', created_date) AS DATE) AS week FROM buyer),
cohorts AS (SELECT customer_id, MIN(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       COUNT(*) AS active_customers, CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM weeks w JOIN cohorts c ON w.customer_id = c.customer_id JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, w.week, s.cohort_size
