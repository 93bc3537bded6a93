SELECT (dayofweek(sale_date) + 1)::INT AS weekday_no, dayname(sale_date) AS weekday_name,
       strftime(sale_date, '%m-%d') IN ('01-01', '05-01', '07-20', '12-25') AS is_holiday,
       count(DISTINCT sale_date) AS day_count, count(*) AS line_count, count(DISTINCT sale_id) AS sale_count,
       sum(total) AS revenue, sale_count / day_count AS sales_per_day
FROM ${sales_facts}
GROUP BY 1, 2, 3
