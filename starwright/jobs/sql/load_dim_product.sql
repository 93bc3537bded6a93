SELECT product_id, 'P-' || product_id AS product_key, product_name, description, category, price,
       TIMESTAMP '2025-01-01' AS created_at, NULL::TIMESTAMP AS modified_at, true AS is_active
FROM products
