SELECT DISTINCT * FROM retail_transactions
