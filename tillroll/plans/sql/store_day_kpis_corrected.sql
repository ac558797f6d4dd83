WITH versions AS (
    SELECT product_id, price, valid_from,
           LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY rn) AS valid_to
    FROM (
        SELECT product_id, price, created_at AS valid_from, rn
        FROM (
            SELECT product_id, price, created_at,
                   LAG(price) OVER (PARTITION BY product_id ORDER BY created_at, price NULLS FIRST) AS prev_value,
                   ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY created_at, price NULLS FIRST) AS rn
            FROM products WHERE created_at IS NOT NULL
        )
        WHERE rn = 1 OR prev_value IS DISTINCT FROM price
    )
),
current_tx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY transaction_id
            ORDER BY inserted_at DESC NULLS LAST, quantity ASC NULLS LAST, payment_method ASC NULLS LAST,
                     customer_id ASC NULLS LAST, product_id ASC NULLS LAST, employee_id ASC NULLS LAST,
                     store_id ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM retail_transactions)
    ) WHERE rn = 1
),
priced AS (
SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.quantity,
       v.price AS unit_price, v.price * t.quantity AS total_amount, t.created_at,
       CAST(t.created_at AS DATE) AS created_date
FROM current_tx t
LEFT JOIN versions v
  ON v.product_id = t.product_id AND t.created_at >= v.valid_from
 AND (v.valid_to IS NULL OR t.created_at < v.valid_to)
WHERE t.created_at IS NOT NULL
  AND t.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
),
units AS (
    SELECT store_id, created_date, product_id, SUM(quantity) AS units,
           ROW_NUMBER() OVER (PARTITION BY store_id, created_date ORDER BY SUM(quantity) DESC NULLS LAST, product_id) AS rn
    FROM priced GROUP BY store_id, created_date, product_id
)
SELECT p.store_id, p.created_date AS date, COUNT(*) AS transaction_count,
       CAST(SUM(total_amount) AS DOUBLE) AS total_sales,
       CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS avg_transaction,
       ANY_VALUE(u.product_id) AS top_product_id, CAST(ANY_VALUE(u.units) AS BIGINT) AS top_units
FROM priced p
JOIN units u ON u.rn = 1 AND u.created_date = p.created_date AND u.store_id IS NOT DISTINCT FROM p.store_id
GROUP BY p.store_id, p.created_date
