WITH staged_stores AS (SELECT * FROM stores WHERE created_at IS NOT NULL),
staged_employees AS (SELECT * FROM employees WHERE created_at IS NOT NULL),
staged_products AS (SELECT * FROM products WHERE created_at IS NOT NULL),
staged_customers AS (SELECT * FROM customers WHERE created_at IS NOT NULL),
staged_retail_transactions AS (SELECT * FROM retail_transactions WHERE created_at IS NOT NULL),
fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.quantity,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM staged_retail_transactions t JOIN staged_products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
ds AS (SELECT DISTINCT store_id, store_name FROM staged_stores),
dc AS (SELECT DISTINCT customer_id, name AS customer_name FROM staged_customers),
dp AS (SELECT DISTINCT product_id, product_name, price FROM staged_products),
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
SELECT 'stores' AS table_name, CAST(created_at AS DATE) AS day, COUNT(*) AS stored_rows FROM stores WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'employees', CAST(created_at AS DATE), COUNT(*) FROM employees WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'products', CAST(created_at AS DATE), COUNT(*) FROM products WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'customers', CAST(created_at AS DATE), COUNT(*) FROM customers WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'retail_transactions', CAST(created_at AS DATE), COUNT(*) FROM retail_transactions WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'fact_transactions', created_date, COUNT(*) FROM fact GROUP BY 2
UNION ALL SELECT 'mart_store_sales', date, COUNT(*) FROM store_mart GROUP BY 2
UNION ALL SELECT 'mart_store_transaction_count', date, COUNT(*) FROM store_mart GROUP BY 2
UNION ALL SELECT 'mart_customer_avg_purchase', date, COUNT(*) FROM customer_mart GROUP BY 2
UNION ALL SELECT 'mart_store_top_product', date, COUNT(*) FROM top_mart GROUP BY 2
UNION ALL SELECT 'mart_store_avg_transaction', date, COUNT(*) FROM store_mart GROUP BY 2
