SELECT 'dim_customer' AS table_name, customer_id AS member_id, 'C-' || customer_id AS business_key,
       customer_name AS member_name, email, phone, 'Colombia' AS country
FROM customers
UNION ALL SELECT 'dim_product', product_id, 'P-' || product_id, product_name, NULL, NULL, NULL FROM products
UNION ALL SELECT 'dim_employee', employee_id, 'E-' || employee_id, employee_name, email, phone, NULL FROM employees
UNION ALL SELECT 'dim_supplier', supplier_id, 'PR-' || supplier_id, supplier_name, NULL, phone, NULL FROM suppliers
UNION ALL SELECT 'dim_carrier', carrier_id, 'T-' || carrier_id, carrier_name, email, phone, NULL FROM carriers
UNION ALL SELECT 'dim_location', location_id, NULL, city, NULL, NULL, country FROM ${load_dim_location}
UNION ALL SELECT 'dim_shipment_status', status_id, NULL, status_name, NULL, NULL, NULL FROM ${shipment_statuses}
UNION ALL
SELECT 'dim_date', row_number() OVER (ORDER BY day), NULL, strftime(day, '%Y-%m-%d'), NULL, NULL, NULL
FROM generate_series(DATE '2024-01-01', DATE '2029-01-01', INTERVAL 1 DAY) days (day)
