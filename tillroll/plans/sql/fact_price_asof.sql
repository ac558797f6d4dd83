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
)
SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.quantity,
       v.price AS unit_price, v.price * t.quantity AS total_amount, t.created_at,
       CAST(t.created_at AS DATE) AS created_date
FROM retail_transactions t
LEFT JOIN versions v
  ON v.product_id = t.product_id AND t.created_at >= v.valid_from
 AND (v.valid_to IS NULL OR t.created_at < v.valid_to)
WHERE t.created_at IS NOT NULL
  AND t.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
