-- Every cell of every extract as text, with the id of its row.
SELECT 'products' AS table_name, * FROM (SELECT product_id AS id, COLUMNS(*)::TEXT FROM products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'product_changes', * FROM (SELECT change_id AS id, COLUMNS(*)::TEXT FROM product_changes)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'customers', * FROM (SELECT customer_id AS id, COLUMNS(*)::TEXT FROM customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'suppliers', * FROM (SELECT supplier_id AS id, COLUMNS(*)::TEXT FROM suppliers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'employees', * FROM (SELECT employee_id AS id, COLUMNS(*)::TEXT FROM employees)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'carriers', * FROM (SELECT carrier_id AS id, COLUMNS(*)::TEXT FROM carriers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'routes', * FROM (SELECT route_id AS id, COLUMNS(*)::TEXT FROM routes)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'sale_headers', * FROM (SELECT sale_id AS id, COLUMNS(*)::TEXT FROM sale_headers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'sale_details', * FROM (SELECT sale_line_id AS id, COLUMNS(*)::TEXT FROM sale_details)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'stock_readings', * FROM (SELECT inventory_id AS id, COLUMNS(*)::TEXT FROM stock_readings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'shipment_orders', * FROM (SELECT shipment_order_id AS id, COLUMNS(*)::TEXT FROM shipment_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
UNION ALL
SELECT 'shipment_details', * FROM (SELECT shipment_detail_id AS id, COLUMNS(*)::TEXT FROM shipment_details)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
