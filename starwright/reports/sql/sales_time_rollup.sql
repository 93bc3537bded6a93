WITH days AS (
    SELECT day::DATE AS sale_date,
           year(day)::INT AS year_no, quarter(day)::INT AS quarter_no, month(day)::INT AS month_no,
           (count(*) FILTER (dayofyear(day) = 1 OR dayname(day) = 'Sunday')
               OVER (PARTITION BY year(day) ORDER BY day))::INT
               AS week_no,
           dayofmonth(day)::INT AS day_no
    FROM generate_series(DATE '2024-01-01', DATE '2029-01-01', INTERVAL 1 DAY) calendar (day)
)
SELECT list_element(['all', 'year', 'quarter', 'month', 'week', 'day'],
                    1 + list_count([year_no, quarter_no, month_no, week_no, day_no]))
           AS grain,
       year_no, quarter_no, month_no, week_no, day_no, count(*) AS line_count, count(DISTINCT sale_id) AS sale_count,
       sum(quantity)::BIGINT AS units, sum(total) AS revenue
FROM ${sales_facts} JOIN days USING (sale_date)
GROUP BY ROLLUP (year_no, quarter_no, month_no, week_no, day_no)
HAVING count(*) > 0
