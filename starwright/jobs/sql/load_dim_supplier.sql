SELECT supplier_id, 'PR-' || supplier_id AS supplier_key, supplier_name, contact, phone, address,
       TIMESTAMP '2025-01-01' AS created_at, NULL::TIMESTAMP AS modified_at, true AS is_active
FROM suppliers
