SELECT received_at::DATE AS received_date, count(*) AS row_count, count(*) - count(quantity) AS null_quantity,
       count(*) FILTER (quantity <= 0) AS bad_quantity, count(*) FILTER (unit_price <= 0) AS bad_price,
       count(*) - count(products.product_id) AS unknown_product,
       avg(quantity * unit_price::DECIMAL(38, 2))::DOUBLE AS mean_total,
       CASE WHEN null_quantity + bad_quantity + bad_price + unknown_product > 0 THEN 'Error'
            WHEN mean_total NOT BETWEEN 10000 AND 10000000 THEN 'Advertencia'
            ELSE 'Éxito' END AS outcome
FROM sale_details LEFT JOIN products USING (product_id)
GROUP BY 1
