WITH facts AS (
    SELECT customer_id, total, lower(rtrim(city, ' ')) AS city_key,
           CASE WHEN city IN ('Bogotá', 'Medellín') THEN 'Andina'
                WHEN city = 'Cali' THEN 'Pacífica'
                WHEN city IN ('Barranquilla', 'Cartagena') THEN 'Caribe'
                ELSE 'Otra' END AS region
    FROM ${sales_facts} JOIN ${cleanse_customers} USING (customer_id)
)
SELECT CASE grouping(region, city_key) WHEN 3 THEN 'country' WHEN 1 THEN 'region' ELSE 'city' END AS grain,
       region, city_key, count(DISTINCT customer_id) AS buyers, count(*) AS line_count, sum(total) AS revenue
FROM facts
GROUP BY ROLLUP (region, city_key)
HAVING count(*) > 0
