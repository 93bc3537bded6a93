WITH cells AS (
    SELECT 'products' AS table_name, product_id AS member_id,
           unnest(['product_name', 'category', 'price']) AS column_name,
           unnest([product_name, category, price::TEXT]) AS value
    FROM products
    UNION ALL
    SELECT 'customers', customer_id, unnest(['customer_name', 'email', 'phone', 'city', 'postal_code']),
           unnest([customer_name, email, phone, city, postal_code])
    FROM customers
    UNION ALL
    SELECT 'employees', employee_id, unnest(['employee_name', 'job_title', 'email', 'phone']),
           unnest([employee_name, job_title, email, phone])
    FROM employees
    UNION ALL
    SELECT 'suppliers', supplier_id, unnest(['supplier_name', 'contact', 'phone']),
           unnest([supplier_name, contact, phone])
    FROM suppliers
    UNION ALL
    SELECT 'carriers', carrier_id, unnest(['carrier_name', 'contact', 'phone', 'email']),
           unnest([carrier_name, contact, phone, email])
    FROM carriers
)
SELECT table_name, member_id, column_name, if(value IS NULL, 'not_null', 'too_long') AS violation,
       length(rtrim(value, ' '))::INT AS text_length
FROM cells
WHERE (value IS NULL AND (suffix(column_name, '_name') OR column_name IN ('category', 'price', 'job_title')))
   OR text_length > CASE WHEN column_name IN ('category', 'job_title', 'city') THEN 100
                         WHEN column_name = 'phone' THEN 50
                         WHEN column_name = 'postal_code' THEN 20
                         ELSE 255 END
