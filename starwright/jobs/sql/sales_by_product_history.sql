WITH versions AS MATERIALIZED ${scd2_merge_products},
views AS (
    SELECT month_start, lower(rtrim(category, ' ')) AS category_key, product_id, version_no, total, is_current,
           coalesce(valid_from <= sold_at, true) AND coalesce(valid_to > sold_at, true) AS held_then
    FROM ${sales_facts} JOIN versions USING (product_id)
)
SELECT month_start, category_key, count(*) FILTER (held_then) AS lines_then,
       coalesce(sum(total) FILTER (held_then), 0) AS revenue_then,
       count(DISTINCT (product_id, version_no)) FILTER (held_then) AS versions_sold,
       count(*) FILTER (is_current) AS lines_now, coalesce(sum(total) FILTER (is_current), 0) AS revenue_now
FROM views
WHERE held_then OR is_current
GROUP BY 1, 2
