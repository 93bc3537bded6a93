-- The dated sales whose product, customer and employee exist.
SELECT sale.*, lower(rtrim(category, ' ')) AS category_key, lower(rtrim(job_title, ' ')) AS title_key
FROM ${dated_sales} sale
JOIN products USING (product_id)
JOIN customers USING (customer_id)
JOIN employees USING (employee_id)
