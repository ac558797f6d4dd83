WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
)
SELECT store_id, created_date AS date,
       COALESCE(CAST(SUM(total_amount) FILTER (WHERE lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) = 'cash') AS DOUBLE), 0) AS cash,
       COALESCE(CAST(SUM(total_amount) FILTER (WHERE lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) = 'debit card') AS DOUBLE), 0) AS debit_card,
       COALESCE(CAST(SUM(total_amount) FILTER (WHERE lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) = 'bank transfer') AS DOUBLE), 0) AS bank_transfer,
       COALESCE(CAST(SUM(total_amount) FILTER (WHERE lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) = 'e-wallet') AS DOUBLE), 0) AS e_wallet,
       COALESCE(CAST(SUM(total_amount) FILTER (
           WHERE lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) IS NULL OR lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) NOT IN ('cash', 'debit card', 'bank transfer', 'e-wallet')) AS DOUBLE), 0) AS other
FROM fact GROUP BY store_id, created_date
