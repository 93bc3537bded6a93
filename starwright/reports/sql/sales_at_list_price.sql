WITH versions AS (
    SELECT product_id, change_id, changed_at, category, price FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT sale_line_id, sale.product_id, change_id,
       if(change_id IS NULL, products.category, versions.category) AS category,
       if(change_id IS NULL, products.price, versions.price) AS list_price,
       (list_price::DECIMAL(38, 2) - unit_price) * quantity AS markdown
FROM ${sales_facts} sale
JOIN products USING (product_id)
ASOF LEFT JOIN versions ON sale.product_id = versions.product_id AND sold_at >= changed_at
