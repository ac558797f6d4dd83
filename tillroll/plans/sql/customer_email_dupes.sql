WITH pairs AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, customer_id FROM customers WHERE email IS NOT NULL
)
SELECT email, COUNT(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM pairs GROUP BY email HAVING COUNT(*) > 1
