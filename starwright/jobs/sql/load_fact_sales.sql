SELECT sale_line_id, sale_id, (sale_date - DATE '2023-12-31')::INT AS date_key, product_id, customer_id, employee_id,
       quantity, unit_price, 0::DECIMAL(18, 2) AS discount, total::DECIMAL(18, 2) AS total,
       TIMESTAMP '2025-01-01' AS loaded_at
FROM ${sales_facts}
