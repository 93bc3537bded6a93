-- The rows and the control total of the products and of each fact in a cleansed full build.
SELECT 'dim_product' AS table_name, count(*) AS row_count, sum(price) AS amount FROM ${cleanse_products}
UNION ALL SELECT 'fact_sales', count(*), sum(total) FROM ${sales_facts}
UNION ALL SELECT 'fact_inventory', count(*), sum(quantity)::DECIMAL(38, 2) FROM ${repair_stock}
UNION ALL
SELECT 'fact_shipments', count(*), sum(clean.actual_hours)::DECIMAL(38, 2)
FROM ${load_fact_shipments} JOIN ${repair_shipment_hours} clean USING (shipment_order_id, route_id)
