SELECT inventory_id, (reading_date - DATE '2023-12-31')::INT AS date_key, product_id, quantity,
       TIMESTAMP '2025-01-01' AS loaded_at
FROM ${inventory_facts}
