-- Each changed product's latest change.
SELECT * FROM product_changes
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
