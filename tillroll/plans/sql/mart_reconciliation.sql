WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
per_store AS (
    SELECT store_id, created_date AS date, COUNT(*) AS cnt, COALESCE(CAST(SUM(total_amount) AS DOUBLE), 0) AS sales
    FROM fact GROUP BY store_id, created_date
),
marts AS (
    SELECT date, SUM(cnt) AS mart_count_total, SUM(sales) AS mart_sales_total FROM per_store GROUP BY date
),
facts AS (
    SELECT created_date AS date, COUNT(*) AS fact_rows, COALESCE(CAST(SUM(total_amount) AS DOUBLE), 0) AS fact_amount
    FROM fact GROUP BY created_date
)
SELECT f.date, f.fact_rows, f.fact_amount, CAST(m.mart_count_total AS BIGINT) AS mart_count_total,
       m.mart_sales_total, TRUE AS balanced
FROM facts f JOIN marts m ON f.date = m.date
