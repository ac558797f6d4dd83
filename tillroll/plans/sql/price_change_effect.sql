WITH starts AS (
    SELECT product_id, price, created_at AS valid_from, rn FROM (
        SELECT product_id, price, created_at,
               LAG(price) OVER (PARTITION BY product_id ORDER BY created_at, price NULLS FIRST) AS prev_value,
               ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY created_at, price NULLS FIRST) AS rn
        FROM products WHERE created_at IS NOT NULL
    ) WHERE rn = 1 OR prev_value IS DISTINCT FROM price
),
changes AS (
    SELECT * FROM (
        SELECT product_id, valid_from AS changed_at, LAG(price) OVER w AS old_price, price AS new_price, ROW_NUMBER() OVER w AS place
        FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY rn)
    ) WHERE place > 1
),
current_tx AS (
    SELECT product_id, quantity, created_at FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY transaction_id
            ORDER BY inserted_at DESC NULLS LAST, quantity ASC NULLS LAST, payment_method ASC NULLS LAST,
                     customer_id ASC NULLS LAST, product_id ASC NULLS LAST, employee_id ASC NULLS LAST,
                     store_id ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
        FROM retail_transactions
    ) WHERE rn = 1
),
sums AS (
    SELECT c.product_id, c.changed_at, c.old_price, c.new_price, c.place,
           CAST(COALESCE(SUM(CASE WHEN t.created_at < c.changed_at THEN t.quantity END), 0) AS BIGINT) AS units_before,
           CAST(COALESCE(SUM(CASE WHEN t.created_at >= c.changed_at THEN t.quantity END), 0) AS BIGINT) AS units_after
    FROM changes c
    LEFT JOIN current_tx t ON t.product_id = c.product_id
     AND t.created_at >= c.changed_at - INTERVAL 7 DAY AND t.created_at < c.changed_at + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT product_id, changed_at, old_price, new_price, units_before, units_after,
       CASE WHEN units_before > 0 THEN CAST(units_after AS DOUBLE) / units_before - 1 END AS units_change
FROM sums
