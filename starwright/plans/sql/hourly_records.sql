-- Every record of the hourly extracts, with what it adds to the control figures of a landing.
SELECT 'sale_details' AS table_name, sale_line_id AS id, received_at, unit_price AS amount, 0 AS text_length,
       4 - list_count([sale_id::TEXT, product_id::TEXT, quantity::TEXT, unit_price::TEXT]) AS null_cells
FROM sale_details
UNION ALL
SELECT 'stock_readings', inventory_id, received_at, quantity, 0,
       3 - list_count([product_id::TEXT, quantity::TEXT, updated_at::TEXT])
FROM stock_readings
UNION ALL
SELECT 'product_changes', change_id, received_at, price, length(concat(product_name, description, category)),
       4 - list_count([product_name, description, category, price::TEXT])
FROM product_changes
