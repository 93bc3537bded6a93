SELECT product_id, last_day(month) AS month_end, reading_date, repaired_quantity AS quantity,
       repaired_quantity * price::DECIMAL(38, 2) AS stock_value
FROM ${inventory_facts}
JOIN products USING (product_id)
JOIN generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) months (month) ON month_start <= month
WHERE repaired_quantity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, month ORDER BY reading_date DESC, inventory_id DESC) = 1
