SELECT product_id, inventory_id, updated_at, quantity, lag(quantity) OVER in_order AS previous_quantity,
       coalesce(quantity <= 0 AND previous_quantity > 0, false) AS ran_out
FROM (SELECT DISTINCT * FROM stock_readings)
WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND updated_at IS NOT NULL
WINDOW in_order AS (PARTITION BY product_id ORDER BY updated_at, inventory_id)
QUALIFY lead(inventory_id) OVER in_order IS NULL
