SELECT sale_date, count(*) FILTER (received_at < '2025-04-01') AS rows_before, count(*) AS rows_after,
       sum(total) AS revenue, rows_after > rows_before AS rewritten
FROM ${sales_facts}
GROUP BY 1
