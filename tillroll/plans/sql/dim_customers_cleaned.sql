SELECT customer_id, NULLIF(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS customer_name, NULLIF(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email, created_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                 ORDER BY created_at DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST) AS rn
    FROM customers
) WHERE rn = 1
