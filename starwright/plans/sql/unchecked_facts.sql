-- The rows of the three facts as a load without member checks leaves them.
SELECT 'fact_sales' AS table_name, sale_line_id AS source_id, NULL::BIGINT AS shipment_order_id, product_id, customer_id
FROM ${dated_sales}
UNION ALL
SELECT 'fact_inventory', inventory_id, NULL, product_id, NULL FROM ${dated_readings}
UNION ALL
SELECT 'fact_shipments', sale_line_id, shipment_order_id, product_id, customer_id
FROM ${shipped_orders}
JOIN sale_headers USING (sale_id)
JOIN (SELECT DISTINCT * FROM sale_details) USING (sale_id)
