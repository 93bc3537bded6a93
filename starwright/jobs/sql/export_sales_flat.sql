SELECT sale_line_id, sale_date, format('Trimestre {} de {}', quarter(sale_date), year(sale_date)) AS quarter_label,
       strftime(sale_date, '%m-%d') IN ('01-01', '05-01', '07-20', '12-25') AS is_holiday,
       'P-' || product_id AS product_key, product_name, category,
       'C-' || customer_id AS customer_key, customer_name, city,
       'E-' || employee_id AS employee_key, employee_name, quantity, total::DECIMAL(18, 2) AS total
FROM ${sales_facts}
JOIN products USING (product_id)
JOIN customers USING (customer_id)
JOIN employees USING (employee_id)
