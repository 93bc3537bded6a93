WITH movements AS (
    SELECT product_id, month_start, quantity AS sold, total, NULL AS stock FROM ${sales_facts}
    UNION ALL SELECT product_id, month_start, NULL, NULL, repaired_quantity FROM ${inventory_facts}
)
SELECT product_id, month_start, coalesce(sum(sold), 0)::BIGINT AS units, coalesce(sum(total), 0) AS revenue,
       count(stock) AS readings, avg(stock) AS mean_stock, units / nullif(mean_stock, 0) AS turnover
FROM movements
GROUP BY 1, 2
