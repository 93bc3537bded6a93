WITH readings AS (
    SELECT product_id, updated_at, inventory_id,
           CASE WHEN quantity < 0 THEN 0 WHEN quantity > 1000 THEN 100 ELSE quantity END AS on_hand
    FROM stock_readings
    WHERE quantity IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY inventory_id DESC) = 1
)
SELECT sale_line_id, sale.product_id, quantity, inventory_id, on_hand, quantity > on_hand AS oversold
FROM ${sales_facts} sale
ASOF LEFT JOIN readings ON sale.product_id = readings.product_id AND sold_at >= updated_at
