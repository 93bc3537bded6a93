SELECT sale_date, category_key, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(total) AS revenue
FROM ${sales_facts}
GROUP BY 1, 2
