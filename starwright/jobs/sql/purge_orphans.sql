SELECT * FROM ${unchecked_facts}
WHERE (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
  AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
