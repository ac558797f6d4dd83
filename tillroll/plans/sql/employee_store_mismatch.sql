WITH homes AS (
    SELECT employee_id, COUNT(store_id) AS n_homes
    FROM (SELECT DISTINCT employee_id, store_id FROM employees) GROUP BY employee_id
),
t AS (SELECT * FROM retail_transactions WHERE store_id IS NOT NULL AND created_at IS NOT NULL)
SELECT t.store_id, CAST(t.created_at AS DATE) AS date, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE h.n_homes > 0 AND NOT EXISTS (
           SELECT 1 FROM employees e WHERE e.employee_id = t.employee_id AND e.store_id = t.store_id
       )) AS cross_store_rows,
       COUNT(*) FILTER (WHERE h.employee_id IS NULL) AS unknown_employee_rows
FROM t LEFT JOIN homes h ON t.employee_id = h.employee_id
GROUP BY ALL
