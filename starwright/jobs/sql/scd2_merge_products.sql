SELECT product_id, (row_number() OVER versions)::INT AS version_no, product_name, description, category, price,
       run_at AS valid_from, lead(run_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM ${product_states}
WINDOW versions AS (PARTITION BY product_id ORDER BY run_no)
