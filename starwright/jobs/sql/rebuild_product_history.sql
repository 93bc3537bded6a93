WITH states AS (
    SELECT product_id, product_name, description, category, price, NULL::TIMESTAMP AS valid_from FROM products
    UNION ALL
    SELECT product_id, product_name, description, category, price, changed_at FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
), kept AS (
    SELECT * FROM states
    QUALIFY (product_name, description, category, price) IS DISTINCT FROM
            lag((product_name, description, category, price))
                OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER versions)::INT AS version_no, product_name, description, category, price,
       valid_from, lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM kept
WINDOW versions AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
