-- Each product's state in the catalog (run 0) and at the two later runs, where it differs from the one before.
WITH runs (run_no, run_at, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-04-01', TIMESTAMP '2025-04-01'), (2, TIMESTAMP '2025-07-01', TIMESTAMP 'infinity')
), states AS (
    SELECT product_id, product_name, description, category, price, 0 AS run_no, NULL::TIMESTAMP AS run_at FROM products
    UNION ALL
    SELECT product_id, product_name, description, category, price, run_no, run_at
    FROM product_changes JOIN runs ON received_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY product_id, run_no ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM states
QUALIFY (product_name, description, category, price) IS DISTINCT FROM
        lag((product_name, description, category, price)) OVER (PARTITION BY product_id ORDER BY run_no)
