WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT sale_id, product_id FROM ${sales_facts})
)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT sale_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
