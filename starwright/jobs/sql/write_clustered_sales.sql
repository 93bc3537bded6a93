SELECT month_start, product_id, count(*) AS line_count, sum(total) AS revenue,
       min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id
FROM ${sales_facts}
GROUP BY 1, 2
