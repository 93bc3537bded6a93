SELECT 'dim_product' AS table_name, TIMESTAMP '2025-07-01' AS last_load_at, NULL::BIGINT AS last_id,
       count(*) - count(known.product_id) AS rows_inserted,
       count(known.product_id) FILTER ((known.product_name, known.description, known.category, known.price)
           IS DISTINCT FROM (latest.product_name, latest.description, latest.category, latest.price)) AS rows_updated
FROM ${latest_changes} latest LEFT JOIN products known USING (product_id)
UNION ALL
SELECT 'fact_sales', TIMESTAMP '2025-07-01', (SELECT max(sale_line_id) FROM sale_details), count(*), 0
FROM ${dated_sales}
WHERE received_at >= '2025-01-01' AND sale_line_id > 0
UNION ALL
SELECT 'fact_inventory', TIMESTAMP '2025-07-01', NULL, count(*), 0
FROM ${dated_readings}
WHERE received_at >= '2025-01-01' AND updated_at > '2025-01-01'
UNION ALL
SELECT unnest(['dim_customer', 'fact_shipments']), TIMESTAMP '2025-01-01', NULL, 0, 0
