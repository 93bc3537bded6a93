WITH totals AS (
    SELECT product_id, sum(total) AS revenue FROM ${sales_facts} GROUP BY 1 HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER by_revenue AS rank_no, sum(revenue) OVER by_revenue AS running_revenue
    FROM totals
    WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
)
SELECT *, CASE WHEN running_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
               WHEN running_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked
