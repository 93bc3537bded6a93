WITH facts AS MATERIALIZED ${all_facts},
asked AS (
    SELECT min_by(customer_id, sale_line_id) AS customer_id, min_by(product_id, sale_line_id) AS product_id
    FROM ${sales_facts} GROUP BY sale_id ORDER BY sale_id DESC LIMIT 5
), found AS (
    SELECT 'customer' AS lookup_by, customer_id AS member_id, * FROM facts SEMI JOIN asked USING (customer_id)
    UNION ALL SELECT 'product', product_id, * FROM facts SEMI JOIN asked USING (product_id)
)
SELECT lookup_by, member_id, table_name, source_id, fact_date, count(*) AS fact_rows, sum(amount) AS amount
FROM found
GROUP BY ALL
