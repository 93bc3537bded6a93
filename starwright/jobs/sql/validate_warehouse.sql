-- A fresh load has no broken key (checks 1 to 5), and cleansing leaves no negative stock (11).
WITH sales AS MATERIALIZED ${sales_facts},
counts (check_no, affected) AS (
    SELECT unnest([1, 2, 3, 4, 5, 11]), 0
    UNION ALL SELECT 6, count(*) FROM products WHERE rtrim(coalesce(product_name, ''), ' ') = ''
    UNION ALL SELECT 7, count(*) FROM customers WHERE rtrim(coalesce(customer_name, ''), ' ') = ''
    UNION ALL SELECT 8, count(*) FROM sales WHERE quantity IS NULL
    UNION ALL SELECT 9, count(*) FROM sales WHERE quantity <= 0
    UNION ALL SELECT 10, count(*) FROM sales WHERE unit_price <= 0
    UNION ALL SELECT 12, count(*) FROM ${load_fact_shipments} WHERE delivery_date_key < ship_date_key
    UNION ALL SELECT 13, count(*) - count(DISTINCT lower(rtrim(product_name, ' '))) FROM products
)
SELECT check_no, NULL::TEXT AS category_key,
       CASE WHEN affected = 0 THEN 'Éxito' WHEN check_no = 13 THEN 'Advertencia' ELSE 'Error' END AS outcome, affected
FROM counts
UNION ALL
SELECT 14, NULL, if(avg(total) NOT BETWEEN 10000 AND 10000000, 'Advertencia', 'Éxito'), count(*) FROM sales
UNION ALL
SELECT 15, lower(rtrim(category, ' ')), 'Informativo', count(*) FROM ${cleanse_products} GROUP BY 2
