SELECT customer_id, max(sale_date) AS last_sale_date, count(DISTINCT sale_id) AS sale_count,
       coalesce(sum(total), 0) AS spend
FROM ${sales_facts}
GROUP BY 1
