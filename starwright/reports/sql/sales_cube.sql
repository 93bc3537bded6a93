WITH facts AS (
    SELECT year(sold_at)::INT AS year_no, lower(rtrim(category, ' ')) AS category_key, title_key, customer_id, total
    FROM ${sales_facts} JOIN ${cleanse_products} USING (product_id)
)
SELECT grouping(year_no, category_key, title_key)::INT AS rolled_up, year_no, category_key, title_key,
       count(*) AS line_count, count(DISTINCT customer_id) AS buyers, sum(total) AS revenue
FROM facts
GROUP BY CUBE (year_no, category_key, title_key)
HAVING count(*) > 0
