SELECT DISTINCT sale_line_id, sale_id, product_id,
       CASE WHEN product_id IN (SELECT product_id FROM products) THEN 1
            WHEN product_id IN (SELECT product_id FROM product_changes c WHERE c.received_at < '2025-04-01') THEN 2
            WHEN product_id IN (SELECT product_id FROM product_changes) THEN 3 END AS loaded_run
FROM sale_details
