WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY unit_price) AS place,
           count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT * FROM sale_details WHERE product_id IS NOT NULL AND unit_price IS NOT NULL)
), medians AS (
    SELECT product_id, unit_price AS median_price FROM lines WHERE n >= 5 AND place = ceil(n / 2)
)
SELECT sale_line_id, product_id, unit_price, median_price,
       CASE WHEN unit_price > 3 * median_price::DECIMAL(38, 2) THEN 'high'
            WHEN 3 * unit_price::DECIMAL(38, 2) < median_price THEN 'low' END AS direction
FROM lines JOIN medians USING (product_id)
WHERE direction IS NOT NULL
