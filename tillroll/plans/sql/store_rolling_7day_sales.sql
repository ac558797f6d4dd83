WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
daily AS (
    SELECT store_id, created_date AS date, COALESCE(CAST(SUM(total_amount) AS DOUBLE), 0) AS daily_sales
    FROM fact GROUP BY store_id, created_date
)
SELECT d.store_id, d.date, SUM(w.daily_sales) AS sales_7d, COUNT(*) AS active_days_7d,
       SUM(w.daily_sales) / 7.0 AS avg_daily_7d
FROM daily d JOIN daily w
  ON w.store_id IS NOT DISTINCT FROM d.store_id AND w.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
GROUP BY d.store_id, d.date
