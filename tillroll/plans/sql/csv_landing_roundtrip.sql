SELECT * FROM retail_transactions WHERE created_at >= TIMESTAMP '2025-08-04 00:00:00' AND created_at < TIMESTAMP '2025-08-05 00:00:00'
