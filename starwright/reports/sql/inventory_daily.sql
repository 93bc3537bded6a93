SELECT product_id, reading_date, inventory_id, quantity, count(*) OVER same_day AS readings
FROM ${inventory_facts}
WINDOW same_day AS (PARTITION BY product_id, reading_date)
QUALIFY inventory_id = max(inventory_id) OVER same_day
