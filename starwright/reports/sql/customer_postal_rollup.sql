WITH homes AS (
    SELECT customer_id, country, lower(rtrim(clean.city, ' ')) AS city_key, lower(rtrim(postal_code, ' ')) AS postal_key
    FROM ${cleanse_customers} clean JOIN customers USING (customer_id)
)
SELECT CASE grouping(city_key, postal_key) WHEN 0 THEN 'postal_code' WHEN 1 THEN 'city' ELSE 'country' END AS grain,
       country, city_key, postal_key, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT sale.customer_id) AS buyers, count(sale_line_id) AS line_count, sum(total) AS revenue
FROM homes LEFT JOIN ${sales_facts} sale USING (customer_id)
GROUP BY country, ROLLUP (city_key, postal_key)
