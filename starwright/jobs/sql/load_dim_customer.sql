SELECT customer_id, 'C-' || customer_id AS customer_key, customer_name, email, phone, address, city, postal_code,
       'Colombia' AS country, TIMESTAMP '2025-01-01' AS created_at, NULL::TIMESTAMP AS modified_at, true AS is_active
FROM customers
