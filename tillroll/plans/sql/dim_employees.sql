SELECT DISTINCT employee_id, employee_name, store_id FROM employees
