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
SELECT d.store_id, d.date, d.daily_sales, p.daily_sales AS prev_day_sales,
       d.daily_sales - p.daily_sales AS change,
       CASE WHEN p.daily_sales <> 0 THEN (d.daily_sales - p.daily_sales) / p.daily_sales END AS pct_change
FROM daily d LEFT JOIN daily p
  ON p.store_id IS NOT DISTINCT FROM d.store_id AND p.date = d.date - INTERVAL 1 DAY
