SELECT 'stores' AS table_name, DATE '2025-08-04' AS target_day, COUNT(*) AS staged_rows FROM stores WHERE created_at >= TIMESTAMP '2025-08-04 00:00:00' AND created_at < TIMESTAMP '2025-08-05 00:00:00'
UNION ALL
SELECT 'employees' AS table_name, DATE '2025-08-04' AS target_day, COUNT(*) AS staged_rows FROM employees WHERE created_at >= TIMESTAMP '2025-08-04 00:00:00' AND created_at < TIMESTAMP '2025-08-05 00:00:00'
UNION ALL
SELECT 'products' AS table_name, DATE '2025-08-04' AS target_day, COUNT(*) AS staged_rows FROM products WHERE created_at >= TIMESTAMP '2025-08-04 00:00:00' AND created_at < TIMESTAMP '2025-08-05 00:00:00'
UNION ALL
SELECT 'customers' AS table_name, DATE '2025-08-04' AS target_day, COUNT(*) AS staged_rows FROM customers WHERE created_at >= TIMESTAMP '2025-08-04 00:00:00' AND created_at < TIMESTAMP '2025-08-05 00:00:00'
UNION ALL
SELECT 'retail_transactions' AS table_name, DATE '2025-08-04' AS target_day, COUNT(*) AS staged_rows FROM retail_transactions WHERE created_at >= TIMESTAMP '2025-08-04 00:00:00' AND created_at < TIMESTAMP '2025-08-05 00:00:00'
