-- Two names are one edit apart if they share the text before and after a gap of at most one character.
WITH names AS (
    SELECT lower(rtrim(product_name, ' ')) AS name, min(product_id) AS product_id, count(*) AS listings
    FROM products
    WHERE rtrim(product_name, ' ') != ''
    GROUP BY 1
), gaps AS (
    SELECT names.*, left(name, place) AS head, substring(name, place + width + 1) AS tail
    FROM names, unnest(range(length(name) + 1)) places (place), unnest([0, 1]) widths (width)
)
SELECT DISTINCT a.product_id AS product_id_a, b.product_id AS product_id_b, a.name AS name_a, b.name AS name_b,
       a.listings AS listings_a, b.listings AS listings_b
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.name < b.name
