WITH events AS (
    SELECT 'stores' AS table_name, CAST(created_at AS DATE) AS created_date, MAX(created_at) AS last_event_at
    FROM stores WHERE created_at IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'employees' AS table_name, CAST(created_at AS DATE) AS created_date, MAX(created_at) AS last_event_at
    FROM employees WHERE created_at IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'products' AS table_name, CAST(created_at AS DATE) AS created_date, MAX(created_at) AS last_event_at
    FROM products WHERE created_at IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'customers' AS table_name, CAST(created_at AS DATE) AS created_date, MAX(created_at) AS last_event_at
    FROM customers WHERE created_at IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'retail_transactions' AS table_name, CAST(created_at AS DATE) AS created_date, MAX(created_at) AS last_event_at
    FROM retail_transactions WHERE created_at IS NOT NULL GROUP BY 2
),
arrivals AS (
    SELECT table_name, CAST(logical_date AS DATE) - 1 AS created_date, MAX(loaded_at) AS last_arrival_at
    FROM staging_loads GROUP BY 1, 2
)
SELECT e.table_name, e.created_date, e.last_event_at, a.last_arrival_at,
       CAST(epoch_us(a.last_arrival_at) - epoch_us(e.last_event_at) AS DOUBLE) / 3600000000 AS lag_hours
FROM events e LEFT JOIN arrivals a USING (table_name, created_date)
