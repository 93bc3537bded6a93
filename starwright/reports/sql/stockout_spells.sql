WITH readings AS (
    SELECT *, row_number() OVER in_order AS place, lead(updated_at) OVER in_order AS next_at
    FROM ${inventory_facts}
    WHERE quantity IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id ORDER BY updated_at, inventory_id)
), sold_out AS (
    SELECT *, place - row_number() OVER (PARTITION BY product_id ORDER BY place) AS spell
    FROM readings
    WHERE quantity <= 0
)
SELECT product_id, arg_min(inventory_id, place) AS first_inventory_id, min(updated_at) AS started_at,
       last(next_at ORDER BY place) AS ended_at, count(*) AS readings
FROM sold_out
GROUP BY product_id, spell
