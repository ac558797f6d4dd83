SELECT 'stores' AS table_name, store_id AS key_value, CAST(SUM(c) AS BIGINT) AS row_count, COUNT(*) AS distinct_versions
FROM (SELECT *, COUNT(*) AS c FROM stores GROUP BY ALL) GROUP BY store_id HAVING store_id IS NULL OR SUM(c) > 1
UNION ALL
SELECT 'employees' AS table_name, employee_id AS key_value, CAST(SUM(c) AS BIGINT) AS row_count, COUNT(*) AS distinct_versions
FROM (SELECT *, COUNT(*) AS c FROM employees GROUP BY ALL) GROUP BY employee_id HAVING employee_id IS NULL OR SUM(c) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, CAST(SUM(c) AS BIGINT) AS row_count, COUNT(*) AS distinct_versions
FROM (SELECT *, COUNT(*) AS c FROM products GROUP BY ALL) GROUP BY product_id HAVING product_id IS NULL OR SUM(c) > 1
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key_value, CAST(SUM(c) AS BIGINT) AS row_count, COUNT(*) AS distinct_versions
FROM (SELECT *, COUNT(*) AS c FROM customers GROUP BY ALL) GROUP BY customer_id HAVING customer_id IS NULL OR SUM(c) > 1
UNION ALL
SELECT 'retail_transactions' AS table_name, transaction_id AS key_value, CAST(SUM(c) AS BIGINT) AS row_count, COUNT(*) AS distinct_versions
FROM (SELECT *, COUNT(*) AS c FROM retail_transactions GROUP BY ALL) GROUP BY transaction_id HAVING transaction_id IS NULL OR SUM(c) > 1
