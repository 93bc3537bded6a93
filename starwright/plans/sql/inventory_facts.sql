-- The dated readings whose product exists.
SELECT * FROM ${dated_readings} WHERE product_id IN (SELECT product_id FROM products)
