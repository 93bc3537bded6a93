WITH flagged AS (
    SELECT inventory_id, product_id, quantity,
           count(*) OVER (PARTITION BY inventory_id) > 1 AS repeated_key,
           quantity IS NULL AS null_quantity,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) AS unknown_product,
           coalesce(updated_at::DATE NOT BETWEEN '2024-01-01' AND '2029-01-01', false) AS unknown_date
    FROM stock_readings
)
SELECT * FROM flagged WHERE repeated_key OR null_quantity OR unknown_product OR unknown_date
