SELECT 'stores' AS table_name, 'store_name' AS column_name, 'too_long' AS rule, COUNT(*) AS violating_rows,
       MIN(store_name) AS example_value
FROM stores WHERE store_name IS NOT NULL AND length(store_name) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'employees' AS table_name, 'employee_name' AS column_name, 'too_long' AS rule, COUNT(*) AS violating_rows,
       MIN(employee_name) AS example_value
FROM employees WHERE employee_name IS NOT NULL AND length(employee_name) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'employees' AS table_name, 'employee_id' AS column_name, 'not_uuid' AS rule, COUNT(*) AS violating_rows,
       MIN(employee_id) AS example_value
FROM employees WHERE employee_id IS NOT NULL AND NOT regexp_full_match(employee_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') HAVING COUNT(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, 'too_long' AS rule, COUNT(*) AS violating_rows,
       MIN(product_name) AS example_value
FROM products WHERE product_name IS NOT NULL AND length(product_name) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, 'too_long' AS rule, COUNT(*) AS violating_rows,
       MIN(category) AS example_value
FROM products WHERE category IS NOT NULL AND length(category) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'customers' AS table_name, 'name' AS column_name, 'too_long' AS rule, COUNT(*) AS violating_rows,
       MIN(name) AS example_value
FROM customers WHERE name IS NOT NULL AND length(name) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 'too_long' AS rule, COUNT(*) AS violating_rows,
       MIN(email) AS example_value
FROM customers WHERE email IS NOT NULL AND length(email) > 100 HAVING COUNT(*) > 0
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_uuid' AS rule, COUNT(*) AS violating_rows,
       MIN(customer_id) AS example_value
FROM customers WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') HAVING COUNT(*) > 0
UNION ALL
SELECT 'retail_transactions' AS table_name, 'payment_method' AS column_name, 'too_long' AS rule, COUNT(*) AS violating_rows,
       MIN(payment_method) AS example_value
FROM retail_transactions WHERE payment_method IS NOT NULL AND length(payment_method) > 50 HAVING COUNT(*) > 0
UNION ALL
SELECT 'retail_transactions' AS table_name, 'transaction_id' AS column_name, 'not_uuid' AS rule, COUNT(*) AS violating_rows,
       MIN(transaction_id) AS example_value
FROM retail_transactions WHERE transaction_id IS NOT NULL AND NOT regexp_full_match(transaction_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') HAVING COUNT(*) > 0
UNION ALL
SELECT 'retail_transactions' AS table_name, 'customer_id' AS column_name, 'not_uuid' AS rule, COUNT(*) AS violating_rows,
       MIN(customer_id) AS example_value
FROM retail_transactions WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') HAVING COUNT(*) > 0
UNION ALL
SELECT 'retail_transactions' AS table_name, 'employee_id' AS column_name, 'not_uuid' AS rule, COUNT(*) AS violating_rows,
       MIN(employee_id) AS example_value
FROM retail_transactions WHERE employee_id IS NOT NULL AND NOT regexp_full_match(employee_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') HAVING COUNT(*) > 0
