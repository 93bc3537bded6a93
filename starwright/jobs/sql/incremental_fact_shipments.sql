SELECT date_trunc('month', DATE '2023-12-31' + ship_date_key)::DATE AS month_start, status_id, count(*) AS row_count,
       count(DISTINCT shipment_order_id) AS order_count, sum(cost) AS amount
FROM ${load_fact_shipments}
GROUP BY 1, 2
