WITH latest AS MATERIALIZED ${current_products}
SELECT product_id, change_id, clean.product_name, clean.category, clean.price
FROM latest JOIN (WITH products AS (SELECT * FROM latest) SELECT * FROM ${cleanse_products}) clean USING (product_id)
