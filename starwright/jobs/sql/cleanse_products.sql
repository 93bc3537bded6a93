WITH standardized AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(lower(category), 'lectron') THEN 'Electrónicos'
             WHEN regexp_matches(lower(category), 'lectrod') THEN 'Electrodomésticos'
             WHEN regexp_matches(lower(category), 'mueb|mobil') THEN 'Muebles'
             WHEN regexp_matches(lower(category), 'celul|movil|móvil|phone') THEN 'Celulares'
             WHEN regexp_matches(lower(category), 'comp|laptop|pc') THEN 'Computadores'
             ELSE category END AS category)
    FROM products
)
SELECT product_id, 'P-' || product_id AS product_key, product_name, category,
       CASE WHEN price < 1000 AND lower(rtrim(category, ' ')) = 'electrónicos' THEN 50000
            WHEN price > 10000000 THEN 5000000
            ELSE price END::DECIMAL(18, 2) AS price
FROM standardized
