WITH facts AS (
    SELECT 'fact_sales' AS table_name, sale_date AS day, product_id, quantity, total AS amount FROM ${sales_facts}
    UNION ALL SELECT 'fact_inventory', reading_date, product_id, quantity, NULL FROM ${inventory_facts}
    UNION ALL
    SELECT 'fact_shipments', DATE '2023-12-31' + ship_date_key, product_id, NULL, cost FROM ${load_fact_shipments}
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT product_id) AS product_count, sum(quantity)::BIGINT AS units, sum(amount) AS amount
FROM facts
GROUP BY 1, 2
