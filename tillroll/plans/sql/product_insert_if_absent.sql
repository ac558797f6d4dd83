SELECT product_id, product_name, category, price, stock, created_at
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY product_id
        ORDER BY CAST(created_at AS DATE) ASC NULLS LAST, created_at ASC NULLS LAST, price ASC NULLS LAST,
                 product_name ASC NULLS LAST, category ASC NULLS LAST, stock ASC NULLS LAST) AS rn
    FROM products WHERE product_id IS NOT NULL
) WHERE rn = 1
