WITH orders AS (
    SELECT month_start, status_id AS stated
    FROM ${shipped_orders} LEFT JOIN ${shipment_statuses} ON status_key = lower(status_name)
)
SELECT month_start, status_id, status_name, count(*) FILTER (coalesce(stated, 1) = status_id) AS order_count,
       count(*) FILTER (stated IS NULL AND status_id = 1) AS defaulted, order_count / count(*) AS month_share
FROM orders, ${shipment_statuses}
GROUP BY 1, 2, 3
