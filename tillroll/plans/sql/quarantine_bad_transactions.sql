WITH numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id, customer_id, product_id, employee_id, store_id,
                                              quantity, payment_method, created_at, inserted_at) AS copy_no
    FROM retail_transactions
),
versions AS (
    SELECT transaction_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM retail_transactions) GROUP BY transaction_id
),
labelled AS (
    SELECT t.transaction_id, t.inserted_at,
           list_sort(list_filter([
               CASE WHEN t.copy_no > 1 THEN 'repeated_row' END,
               CASE WHEN v.n > 1 THEN 'conflicting_key' END,
               CASE WHEN t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
               CASE WHEN t.product_id IS NOT NULL AND t.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product' END,
               CASE WHEN t.employee_id IS NOT NULL AND t.employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) THEN 'unknown_employee' END,
               CASE WHEN t.store_id IS NOT NULL AND t.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) THEN 'unknown_store' END,
               CASE WHEN (t.transaction_id IS NOT NULL AND NOT regexp_full_match(t.transaction_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'))
                      OR (t.customer_id IS NOT NULL AND NOT regexp_full_match(t.customer_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'))
                      OR (t.employee_id IS NOT NULL AND NOT regexp_full_match(t.employee_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')) THEN 'bad_uuid' END,
               CASE WHEN length(t.payment_method) > 50 THEN 'too_long' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM numbered t JOIN versions v ON t.transaction_id = v.transaction_id
)
SELECT transaction_id, inserted_at, reasons FROM labelled WHERE len(reasons) > 0
