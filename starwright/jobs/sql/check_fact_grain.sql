WITH grains (table_name, fact_rows) AS (
    SELECT 'fact_sales', count(*) FROM ${sales_facts} GROUP BY sale_id, product_id
    UNION ALL SELECT 'fact_inventory', count(*) FROM ${inventory_facts} GROUP BY product_id, reading_date
    UNION ALL SELECT 'fact_shipments', count(*) FROM ${load_fact_shipments} GROUP BY shipment_order_id
    UNION ALL SELECT unnest(['fact_sales', 'fact_inventory', 'fact_shipments']), 0
)
SELECT table_name, sum(fact_rows)::BIGINT AS row_count, count(*) FILTER (fact_rows > 0) AS grain_count,
       row_count - grain_count AS surplus_rows, max(fact_rows) AS max_rows,
       if(surplus_rows > 0, 'Advertencia', 'Éxito') AS outcome
FROM grains
GROUP BY 1
