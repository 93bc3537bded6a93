SELECT customer_id, 'C-' || customer_id AS customer_key, lower(email) AS email,
       regexp_replace(phone, '[ ().-]', '', 'g') AS phone,
       CASE WHEN regexp_matches(lower(city), 'bogot|bta') THEN 'Bogotá'
            WHEN regexp_matches(lower(city), 'medell') THEN 'Medellín'
            WHEN regexp_matches(lower(city), 'santiago de cali|^cali *$') THEN 'Cali'
            WHEN regexp_matches(lower(city), 'barranq') THEN 'Barranquilla'
            WHEN regexp_matches(lower(city), 'cartag') THEN 'Cartagena'
            ELSE city END AS city,
       'Colombia' AS country
FROM customers
