WITH s AS (SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL),
e AS (
    SELECT DISTINCT employee_id FROM employees
    WHERE employee_id IS NOT NULL AND (employee_id IS NULL OR regexp_full_match(employee_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'))
      AND (store_id IS NULL OR store_id IN (SELECT store_id FROM s))
),
p AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL AND (customer_id IS NULL OR regexp_full_match(customer_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'))),
t AS (
    SELECT DISTINCT transaction_id FROM retail_transactions
    WHERE transaction_id IS NOT NULL AND (transaction_id IS NULL OR regexp_full_match(transaction_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')) AND (customer_id IS NULL OR regexp_full_match(customer_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')) AND (employee_id IS NULL OR regexp_full_match(employee_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'))
      AND (store_id IS NULL OR store_id IN (SELECT store_id FROM s))
      AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM e))
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM p))
)
SELECT 'stores' AS table_name, (SELECT COUNT(*) FROM s) AS loaded_rows
UNION ALL SELECT 'employees', (SELECT COUNT(*) FROM e)
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM p)
UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM c)
UNION ALL SELECT 'retail_transactions', (SELECT COUNT(*) FROM t)
