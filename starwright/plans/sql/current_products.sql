-- Every product in its latest state, with the change that gave it, if any.
SELECT product_id, product_name, category, price, change_id FROM ${latest_changes}
UNION ALL
SELECT product_id, product_name, category, price, NULL FROM products ANTI JOIN product_changes USING (product_id)
