SELECT store_id, CAST(created_at AS DATE) AS date, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE quantity < 0) AS negative_rows,
       COUNT(*) FILTER (WHERE quantity = 0) AS zero_rows,
       COUNT(*) FILTER (WHERE quantity IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE quantity > 5) AS bulk_rows
FROM retail_transactions WHERE created_at IS NOT NULL
GROUP BY ALL
