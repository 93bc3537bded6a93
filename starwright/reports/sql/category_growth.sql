WITH monthly AS (
    SELECT category_key, month_start, coalesce(sum(total), 0) AS revenue FROM ${sales_facts} GROUP BY 1, 2
)
SELECT this.category_key, this.month_start, this.revenue,
       max(other.revenue) FILTER (other.month_start + INTERVAL 1 MONTH = this.month_start) AS previous_month,
       max(other.revenue) FILTER (other.month_start + INTERVAL 1 YEAR = this.month_start) AS previous_year,
       sum(other.revenue) FILTER (year(other.month_start) = year(this.month_start)) AS year_to_date,
       if(previous_year > 0, (this.revenue - previous_year)::DOUBLE / previous_year::DOUBLE, NULL) AS growth
FROM monthly this
JOIN monthly other
  ON this.category_key IS NOT DISTINCT FROM other.category_key AND other.month_start <= this.month_start
GROUP BY 1, 2, 3
