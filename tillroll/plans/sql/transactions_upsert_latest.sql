WITH current_tx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY transaction_id
            ORDER BY inserted_at DESC NULLS LAST, quantity ASC NULLS LAST, payment_method ASC NULLS LAST,
                     customer_id ASC NULLS LAST, product_id ASC NULLS LAST, employee_id ASC NULLS LAST,
                     store_id ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM retail_transactions)
    ) WHERE rn = 1
)
SELECT * FROM current_tx
