SELECT date_trunc('quarter', sold_at)::DATE AS quarter_start, employee_id, title_key,
       count(DISTINCT sale_id) AS sale_count, count(DISTINCT customer_id) AS buyers, coalesce(sum(total), 0) AS revenue,
       (rank() OVER (PARTITION BY quarter_start, title_key ORDER BY revenue DESC))::INT AS rank_no
FROM ${sales_facts}
GROUP BY 1, 2, 3
