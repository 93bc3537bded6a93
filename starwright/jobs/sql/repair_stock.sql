SELECT inventory_id, product_id, reading_date, repaired_quantity AS quantity,
       repaired_quantity IS DISTINCT FROM fact.quantity AS repaired
FROM ${inventory_facts} fact
