-- Every column of every extract, with the name that Spark has for its type.
SELECT table_name, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('products', 'product_changes', 'customers', 'suppliers', 'employees', 'carriers', 'routes',
                     'sale_headers', 'sale_details', 'stock_readings', 'shipment_orders', 'shipment_details')
