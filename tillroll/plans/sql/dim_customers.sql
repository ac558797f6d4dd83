SELECT DISTINCT customer_id, name AS customer_name FROM customers
