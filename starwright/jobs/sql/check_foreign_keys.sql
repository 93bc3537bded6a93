WITH lines AS (SELECT DISTINCT * FROM sale_details), readings AS (SELECT DISTINCT * FROM stock_readings),
used (check_no, key_value, found) AS (
    SELECT 1, sale_id, sale_id IN (SELECT sale_id FROM sale_headers) FROM lines
    UNION ALL SELECT 2, product_id, product_id IN (SELECT product_id FROM products) FROM lines
    UNION ALL SELECT 3, customer_id, customer_id IN (SELECT customer_id FROM customers) FROM sale_headers
    UNION ALL SELECT 4, employee_id, employee_id IN (SELECT employee_id FROM employees) FROM sale_headers
    UNION ALL SELECT 5, product_id, product_id IN (SELECT product_id FROM products) FROM readings
    UNION ALL SELECT 6, sale_id, sale_id IN (SELECT sale_id FROM sale_headers) FROM shipment_orders
    UNION ALL SELECT 7, carrier_id, carrier_id IN (SELECT carrier_id FROM carriers) FROM shipment_orders
    UNION ALL
    SELECT 8, shipment_order_id, shipment_order_id IN (SELECT shipment_order_id FROM shipment_orders)
    FROM shipment_details
    UNION ALL SELECT 9, carrier_id, carrier_id IN (SELECT carrier_id FROM carriers) FROM routes
), checks (check_no, table_name, column_name, parent_table) AS (
    VALUES (1, 'sale_details', 'sale_id', 'sale_headers'), (2, 'sale_details', 'product_id', 'products'),
           (3, 'sale_headers', 'customer_id', 'customers'), (4, 'sale_headers', 'employee_id', 'employees'),
           (5, 'stock_readings', 'product_id', 'products'), (6, 'shipment_orders', 'sale_id', 'sale_headers'),
           (7, 'shipment_orders', 'carrier_id', 'carriers'),
           (8, 'shipment_details', 'shipment_order_id', 'shipment_orders'), (9, 'routes', 'carrier_id', 'carriers')
)
SELECT table_name, column_name, parent_table, count(used.check_no) AS row_count,
       row_count - count(key_value) AS null_keys, count(key_value) FILTER (NOT found) AS unknown_keys,
       null_keys + unknown_keys AS affected, if(affected > 0, 'Error', 'Éxito') AS outcome
FROM checks LEFT JOIN used USING (check_no)
GROUP BY 1, 2, 3
