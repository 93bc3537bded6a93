SELECT product_id, product_name, description, category, price,
       coalesce(first(valid_from) OVER (PARTITION BY product_id ORDER BY version_no), '2025-01-01') AS created_at,
       if(version_no > 1, valid_from, NULL) AS modified_at
FROM ${scd2_merge_products}
QUALIFY is_current
