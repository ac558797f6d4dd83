WITH ordered AS (
    SELECT store_id, store_name, created_at,
           LAG(store_name) OVER (PARTITION BY store_id ORDER BY created_at, store_name NULLS FIRST) AS prev_value,
           ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY created_at, store_name NULLS FIRST) AS rn
    FROM stores WHERE created_at IS NOT NULL
),
starts AS (
    SELECT store_id, store_name, created_at AS valid_from, rn FROM ordered
    WHERE rn = 1 OR prev_value IS DISTINCT FROM store_name
)
SELECT store_id, store_name, valid_from,
       LEAD(valid_from) OVER (PARTITION BY store_id ORDER BY rn) AS valid_to,
       LEAD(valid_from) OVER (PARTITION BY store_id ORDER BY rn) IS NULL AS is_current
FROM starts
