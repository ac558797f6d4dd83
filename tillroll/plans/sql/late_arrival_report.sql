SELECT CAST(created_at AS DATE) AS created_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE inserted_at >= CAST(CAST(created_at AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
       MAX(inserted_at) AS last_inserted_at
FROM retail_transactions WHERE created_at IS NOT NULL
GROUP BY ALL
