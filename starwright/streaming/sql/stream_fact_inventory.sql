SELECT product_id, reading_date, inventory_id, repaired_quantity AS quantity
FROM ${inventory_facts}
QUALIFY inventory_id = max(inventory_id) OVER (PARTITION BY product_id, reading_date)
