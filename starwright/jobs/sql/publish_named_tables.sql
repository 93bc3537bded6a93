WITH published AS (
    SELECT table_name, member_id AS id, true AS first, price AS amount
    FROM ${load_dimensions} LEFT JOIN ${cleanse_products} ON table_name = 'dim_product' AND member_id = product_id
    UNION ALL SELECT table_name, source_id, fact_date < '2025-04-01', cleansed_amount FROM ${all_facts}
)
SELECT table_name, count(*) FILTER (first) AS rows_before, count(id) AS row_count, min(id) AS min_key,
       max(id) AS max_key, sum(amount) AS control_total
FROM (SELECT table_name FROM ${table_row_counts}) LEFT JOIN published USING (table_name)
GROUP BY 1
