WITH ordered AS (
    SELECT product_id, price, created_at,
           LAG(price) OVER (PARTITION BY product_id ORDER BY created_at, price NULLS FIRST) AS prev_value,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY created_at, price NULLS FIRST) AS rn
    FROM products WHERE created_at IS NOT NULL
),
starts AS (
    SELECT product_id, price, created_at AS valid_from, rn FROM ordered
    WHERE rn = 1 OR prev_value IS DISTINCT FROM price
)
SELECT product_id, price, valid_from,
       LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY rn) AS valid_to,
       LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY rn) IS NULL AS is_current
FROM starts
