SELECT customer_id, coalesce(customer_name, 'Desconocido') AS customer_name, coalesce(email, 'N/A') AS email,
       coalesce(phone, 'N/A') AS phone, coalesce(address, 'Desconocido') AS address,
       coalesce(city, 'Desconocido') AS city, coalesce(postal_code, 'N/A') AS postal_code,
       (6 - list_count([c.customer_name, c.email, c.phone, c.address, c.city, c.postal_code]))::INT AS filled_count
FROM customers c
