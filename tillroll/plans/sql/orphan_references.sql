SELECT 'retail_transactions' AS child_table, 'customer_id' AS child_column, customer_id AS missing_value, COUNT(*) AS child_rows
FROM retail_transactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'retail_transactions' AS child_table, 'product_id' AS child_column, product_id AS missing_value, COUNT(*) AS child_rows
FROM retail_transactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'retail_transactions' AS child_table, 'employee_id' AS child_column, employee_id AS missing_value, COUNT(*) AS child_rows
FROM retail_transactions WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL
SELECT 'retail_transactions' AS child_table, 'store_id' AS child_column, store_id AS missing_value, COUNT(*) AS child_rows
FROM retail_transactions WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
UNION ALL
SELECT 'employees' AS child_table, 'store_id' AS child_column, store_id AS missing_value, COUNT(*) AS child_rows
FROM employees WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY store_id
