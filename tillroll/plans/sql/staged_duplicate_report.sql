SELECT 'stores' AS table_name, CAST(created_at AS DATE) AS created_date, CAST(SUM(c) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows, COUNT(DISTINCT store_id) AS distinct_keys
FROM (SELECT *, COUNT(*) AS c FROM stores GROUP BY ALL) GROUP BY CAST(created_at AS DATE)
UNION ALL
SELECT 'employees' AS table_name, CAST(created_at AS DATE) AS created_date, CAST(SUM(c) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows, COUNT(DISTINCT employee_id) AS distinct_keys
FROM (SELECT *, COUNT(*) AS c FROM employees GROUP BY ALL) GROUP BY CAST(created_at AS DATE)
UNION ALL
SELECT 'products' AS table_name, CAST(created_at AS DATE) AS created_date, CAST(SUM(c) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows, COUNT(DISTINCT product_id) AS distinct_keys
FROM (SELECT *, COUNT(*) AS c FROM products GROUP BY ALL) GROUP BY CAST(created_at AS DATE)
UNION ALL
SELECT 'customers' AS table_name, CAST(created_at AS DATE) AS created_date, CAST(SUM(c) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows, COUNT(DISTINCT customer_id) AS distinct_keys
FROM (SELECT *, COUNT(*) AS c FROM customers GROUP BY ALL) GROUP BY CAST(created_at AS DATE)
UNION ALL
SELECT 'retail_transactions' AS table_name, CAST(created_at AS DATE) AS created_date, CAST(SUM(c) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows, COUNT(DISTINCT transaction_id) AS distinct_keys
FROM (SELECT *, COUNT(*) AS c FROM retail_transactions GROUP BY ALL) GROUP BY CAST(created_at AS DATE)
