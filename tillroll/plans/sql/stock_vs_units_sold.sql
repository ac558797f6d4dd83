WITH latest AS (
    SELECT product_id, stock,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, stock DESC NULLS LAST) AS rn
    FROM products
),
sold AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(*) AS transaction_rows
    FROM retail_transactions GROUP BY product_id
)
SELECT l.product_id, l.stock, COALESCE(s.units_sold, 0) AS units_sold,
       COALESCE(s.transaction_rows, 0) AS transaction_rows,
       COALESCE(s.units_sold, 0) > l.stock AS oversold
FROM latest l LEFT JOIN sold s ON l.product_id = s.product_id
WHERE l.rn = 1
