WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.quantity,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
ds AS (SELECT DISTINCT store_id, store_name FROM stores),
dc AS (SELECT DISTINCT customer_id, name AS customer_name FROM customers),
dp AS (SELECT DISTINCT product_id, product_name, price FROM products),
store_mart AS (
    SELECT DISTINCT f.store_id, ds.store_name, f.created_date AS date
    FROM fact f LEFT JOIN ds ON f.store_id = ds.store_id
),
customer_mart AS (
    SELECT DISTINCT f.customer_id, dc.customer_name, f.created_date AS date
    FROM fact f LEFT JOIN dc ON f.customer_id = dc.customer_id
),
units AS (
    SELECT store_id, product_id, created_date AS date, SUM(quantity) AS units_sold
    FROM fact GROUP BY store_id, product_id, created_date
),
winners AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, date ORDER BY units_sold DESC NULLS LAST, product_id) AS rn
        FROM units
    ) WHERE rn = 1
),
top_mart AS (
    SELECT w.store_id, w.date FROM winners w LEFT JOIN dp ON w.product_id = dp.product_id
)
SELECT 'dim_stores' AS table_name, (SELECT COUNT(*) FROM ds) AS stored_rows
UNION ALL SELECT 'dim_employees', (SELECT COUNT(*) FROM (SELECT DISTINCT employee_id, employee_name, store_id FROM employees))
UNION ALL SELECT 'dim_products', (SELECT COUNT(*) FROM dp)
UNION ALL SELECT 'dim_customers', (SELECT COUNT(*) FROM dc)
UNION ALL SELECT 'fact_transactions', (SELECT COUNT(*) FROM fact)
UNION ALL SELECT 'mart_store_sales', (SELECT COUNT(*) FROM store_mart)
UNION ALL SELECT 'mart_store_transaction_count', (SELECT COUNT(*) FROM store_mart)
UNION ALL SELECT 'mart_customer_avg_purchase', (SELECT COUNT(*) FROM customer_mart)
UNION ALL SELECT 'mart_store_top_product', (SELECT COUNT(*) FROM top_mart)
UNION ALL SELECT 'mart_store_avg_transaction', (SELECT COUNT(*) FROM store_mart)
