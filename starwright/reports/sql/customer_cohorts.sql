WITH purchases AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM ${sales_facts}
), cohorts AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_later,
           count(DISTINCT customer_id) AS buyers, sum(total) AS revenue
    FROM purchases
    GROUP BY 1, 2
)
SELECT *, buyers / first(buyers) OVER (PARTITION BY cohort_month ORDER BY months_later) AS retention FROM cohorts
