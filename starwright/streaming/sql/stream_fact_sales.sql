SELECT sale_line_id, sale_id, sale_date, product_id, customer_id, employee_id, quantity, unit_price,
       total::DECIMAL(18, 2) AS total
FROM ${sales_facts}
