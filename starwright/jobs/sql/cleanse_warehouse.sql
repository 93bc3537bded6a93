WITH cells AS (
    SELECT 'dim_product' AS table_name, unnest(['category', 'price']) AS column_name,
           unnest([raw.category != clean.category, raw.price != clean.price]) AS changed
    FROM products raw JOIN ${cleanse_products} clean USING (product_id)
    UNION ALL
    SELECT 'dim_customer', unnest(['email', 'phone', 'city']),
           unnest([raw.email != clean.email, raw.phone != clean.phone, raw.city != clean.city])
    FROM customers raw JOIN ${cleanse_customers} clean USING (customer_id)
    UNION ALL
    SELECT 'fact_inventory', 'quantity', repaired FROM ${repair_stock}
    UNION ALL
    SELECT 'fact_shipments', unnest(['estimated_hours', 'actual_hours']),
           unnest([raw.estimated_hours != clean.estimated_hours, raw.actual_hours != clean.actual_hours])
    FROM ${load_fact_shipments} raw JOIN ${repair_shipment_hours} clean USING (shipment_order_id, route_id)
), counts AS (
    SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (changed) AS rows_changed
    FROM cells
    GROUP BY 1, 2
)
SELECT table_name, column_name, coalesce(row_count, 0) AS row_count, coalesce(rows_changed, 0) AS rows_changed
FROM (VALUES ('dim_product', 'category'), ('dim_product', 'price'), ('dim_customer', 'email'),
             ('dim_customer', 'phone'), ('dim_customer', 'city'), ('fact_inventory', 'quantity'),
             ('fact_shipments', 'estimated_hours'),
             ('fact_shipments', 'actual_hours')) cleansed (table_name, column_name)
LEFT JOIN counts USING (table_name, column_name)
