WITH counts (check_name, affected) AS (
    SELECT 'product_name_blank', count(*) FROM products WHERE rtrim(coalesce(product_name, ''), ' ') = ''
    UNION ALL SELECT 'customer_name_blank', count(*) FROM customers WHERE rtrim(coalesce(customer_name, ''), ' ') = ''
    UNION ALL SELECT 'quantity_null', count(DISTINCT sale_line_id) FROM sale_details WHERE quantity IS NULL
    UNION ALL SELECT 'quantity_range', count(DISTINCT sale_line_id) FROM sale_details WHERE quantity <= 0
    UNION ALL SELECT 'price_range', count(DISTINCT sale_line_id) FROM sale_details WHERE unit_price <= 0
    UNION ALL SELECT 'stock_range', count(DISTINCT inventory_id) FROM stock_readings WHERE quantity < 0
    UNION ALL SELECT 'date_order', count(*) FROM shipment_orders WHERE delivered_at::DATE < shipped_at::DATE
    UNION ALL SELECT 'product_name_repeats', count(*) - count(DISTINCT lower(rtrim(product_name, ' '))) FROM products
), graded AS (
    SELECT *, CASE WHEN affected = 0 THEN 3 WHEN check_name IN ('stock_range', 'product_name_repeats') THEN 2 ELSE 1 END
           AS grade
    FROM counts
)
SELECT check_name, affected, ['Error', 'Advertencia', 'Éxito'][grade] AS outcome,
       count(*) OVER (PARTITION BY grade) AS same_outcome,
       (row_number() OVER (ORDER BY grade, affected DESC, check_name))::INT AS finding_no
FROM graded
