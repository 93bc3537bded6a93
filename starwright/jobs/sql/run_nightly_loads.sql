-- A fact row is added by the first run that sees both its origin and its product.
WITH known AS (
    SELECT product_id, min(run_no) AS known_in
    FROM (SELECT product_id, 1 AS run_no FROM products
          UNION ALL SELECT product_id, if(received_at < '2025-06-30', 2, 3) FROM product_changes)
    GROUP BY 1
), seen AS (
    SELECT DISTINCT origin, origin_id,
           1 + (received_at >= '2025-06-29')::INT + (received_at >= '2025-06-30')::INT AS seen_in
    FROM (SELECT 'sale_details' AS origin, sale_line_id AS origin_id, received_at FROM sale_details
          UNION ALL SELECT 'stock_readings', inventory_id, received_at FROM stock_readings)
), facts AS (
    WITH products AS (SELECT product_id, '' AS category FROM known) FROM ${all_facts}
)
SELECT greatest(known_in, seen_in) AS run_no, table_name, fact_date, count(*) AS rows_inserted,
       count(*) FILTER (seen_in < known_in) AS rows_released, count(*) FILTER (failing) AS rows_failing,
       coalesce(sum(cleansed_amount), 0) AS amount
FROM facts JOIN known USING (product_id) JOIN seen USING (origin, origin_id)
GROUP BY 1, 2, 3
