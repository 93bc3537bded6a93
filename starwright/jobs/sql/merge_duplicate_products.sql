WITH listings AS (
    SELECT *, lower(rtrim(product_name, ' ')) AS name_key,
           if(name_key != '', min(product_id) OVER (PARTITION BY name_key), product_id) AS survivor_id
    FROM products
), sales AS (
    SELECT product_id, count(*) AS line_count, sum(total) AS revenue FROM ${sales_facts} GROUP BY 1
)
SELECT survivor_id AS product_id, first(product_name ORDER BY listings.product_id) AS product_name,
       count(*) AS listings, coalesce(sum(line_count), 0)::BIGINT AS line_count, sum(revenue) AS revenue
FROM listings LEFT JOIN sales USING (product_id)
GROUP BY survivor_id
