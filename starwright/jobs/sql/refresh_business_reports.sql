SELECT 'top_products' AS table_name, product_name AS label, line_count AS fact_rows, rank_no, revenue AS amount,
       NULL::INT AS mean_days
FROM ${top_products}
UNION ALL
SELECT 'top_customers', customer_name, line_count, rank_no, spend, NULL FROM ${top_customers}
UNION ALL
SELECT 'shipments_by_status', status_name, shipment_rows, NULL, NULL, mean_days FROM ${shipments_by_status}
