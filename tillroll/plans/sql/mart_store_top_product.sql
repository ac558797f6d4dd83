WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
units AS (
    SELECT store_id, product_id, created_date AS date, CAST(SUM(quantity) AS BIGINT) AS units_sold
    FROM fact GROUP BY store_id, product_id, created_date
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, date
                                 ORDER BY units_sold DESC NULLS LAST, product_id) AS rn
    FROM units
)
SELECT r.store_id, dp.product_name, r.product_id, r.units_sold, r.date
FROM ranked r LEFT JOIN (SELECT DISTINCT product_id, product_name, price FROM products) dp
  ON r.product_id = dp.product_id
WHERE r.rn = 1
