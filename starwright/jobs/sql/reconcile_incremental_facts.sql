-- Both sides come from the same source rows, so only a repaired quantity can differ.
WITH held AS (
    SELECT 'fact_sales' AS table_name, sale_line_id AS source_id, sale_date AS day, product_id, quantity
    FROM ${incremental_sales_by_id}
    UNION ALL
    SELECT 'fact_inventory', inventory_id, reading_date, product_id, quantity FROM ${incremental_inventory_by_time}
), expected AS (
    SELECT 'fact_sales' AS table_name, sale_line_id AS source_id, sale_date AS day, product_id, quantity
    FROM ${sales_facts}
    UNION ALL
    SELECT 'fact_inventory', inventory_id, reading_date, product_id, quantity FROM ${repair_stock}
)
SELECT table_name, source_id,
       CASE WHEN held.day IS NULL THEN 'missing' WHEN expected.day IS NULL THEN 'surplus' ELSE 'different' END AS issue,
       coalesce(expected.day, held.day) AS fact_date, coalesce(expected.product_id, held.product_id) AS product_id,
       held.quantity AS stored_quantity, expected.quantity AS expected_quantity
FROM held FULL JOIN expected USING (table_name, source_id)
WHERE held.day IS NULL OR expected.day IS NULL OR held.quantity IS DISTINCT FROM expected.quantity
