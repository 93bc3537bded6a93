-- The rows of the three facts in one shape. A row's origin is its sale line or its reading.
SELECT 'fact_sales' AS table_name, sale_line_id AS source_id, 'sale_details' AS origin, sale_line_id AS origin_id,
       sale_date AS fact_date, product_id, customer_id, total AS amount, total AS cleansed_amount,
       quantity IS NULL OR quantity <= 0 OR unit_price <= 0 AS failing
FROM ${sales_facts}
UNION ALL
SELECT 'fact_inventory', inventory_id, 'stock_readings', inventory_id, reading_date, product_id, NULL, quantity,
       repaired_quantity, false
FROM ${inventory_facts}
UNION ALL
SELECT 'fact_shipments', shipment_order_id, 'sale_details', sale_line_id, DATE '2023-12-31' + ship_date_key,
       product_id, customer_id, cost, cost, delivery_date_key < ship_date_key
FROM ${load_fact_shipments}
