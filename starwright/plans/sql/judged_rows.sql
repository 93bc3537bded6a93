-- The products and fact rows of a full load, each with a key and whether screening lets it into the star.
WITH bad AS MATERIALIZED (SELECT DISTINCT table_name || member_id AS member FROM ${enforce_dimension_constraints}),
candidates AS (
    SELECT 'dim_product' AS table_name, [product_id] AS row_key, 'products' || product_id IN (FROM bad) AS invalid,
           false AS blocked, NULL::DECIMAL(38, 2) AS amount
    FROM products
    UNION ALL
    SELECT 'fact_sales', [sale_line_id], total IS NULL,
           'products' || product_id IN (FROM bad) OR 'customers' || customer_id IN (FROM bad)
               OR 'employees' || employee_id IN (FROM bad), total
    FROM ${sales_facts}
    UNION ALL
    SELECT 'fact_inventory', [inventory_id], quantity IS NULL, 'products' || product_id IN (FROM bad), quantity
    FROM ${inventory_facts}
    UNION ALL
    SELECT 'fact_shipments', [shipment_order_id, sale_line_id, shipment_detail_id, route_id, origin_id, destination_id],
           false,
           'products' || product_id IN (FROM bad) OR 'customers' || customer_id IN (FROM bad)
               OR 'carriers' || carrier_id IN (FROM bad), cost
    FROM ${load_fact_shipments}
)
SELECT table_name, row_key, amount, CASE WHEN invalid THEN 'invalid' WHEN blocked THEN 'blocked' ELSE 'loaded' END AS verdict
FROM candidates
