WITH ids AS (
    SELECT DISTINCT customer_id FROM customers WHERE lower(trim(email)) LIKE '%@example.org'
), erased AS (
    SELECT c.customer_id, CASE WHEN i.customer_id IS NULL THEN c.name END AS customer_name, i.customer_id IS NOT NULL AS gone
    FROM customers c LEFT JOIN ids i USING (customer_id)
), dim AS (
    SELECT DISTINCT * FROM erased
), bought AS (
    SELECT DISTINCT t.customer_id, CAST(t.created_at AS DATE) AS date
    FROM retail_transactions t JOIN products USING (product_id)
    WHERE t.created_at IS NOT NULL
)
SELECT 'customers' AS table_name, count(*) AS rows, count(*) FILTER (gone) AS erased_rows FROM erased
UNION ALL
SELECT 'dim_customers', count(*), count(*) FILTER (gone) FROM dim
UNION ALL
SELECT 'mart_customer_avg_purchase', count(*), count(*) FILTER (gone) FROM bought LEFT JOIN dim USING (customer_id)
