SELECT month_start, product_id, count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(total) AS revenue,
       max(CASE WHEN received_at < '2025-01-01' THEN 1 WHEN received_at < '2025-04-01' THEN 2 ELSE 3 END) AS last_batch
FROM ${sales_facts}
GROUP BY 1, 2
