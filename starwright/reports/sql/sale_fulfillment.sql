WITH sales AS (SELECT sale_id, sale_date, sum(total) AS revenue FROM ${sales_facts} GROUP BY 1, 2),
orders AS (
    SELECT sale_id, shipment_order_id, cost, status_id, DATE '2023-12-31' + ship_date_key AS shipped,
           DATE '2023-12-31' + delivery_date_key AS arrived
    FROM ${shipments_by_order} JOIN shipment_orders USING (shipment_order_id)
)
SELECT sale_id, sale_date, revenue, count(shipment_order_id) AS shipment_count, sum(cost) AS shipping_cost,
       CASE WHEN shipment_count = 0 THEN 'unshipped' WHEN min(status_id) = 3 THEN 'delivered' ELSE 'open' END AS stage,
       (min(shipped) - sale_date)::INT AS days_to_ship,
       if(count(arrived) = shipment_count, max(arrived) - sale_date, NULL)::INT AS days_to_deliver
FROM sales LEFT JOIN orders USING (sale_id)
GROUP BY 1, 2, 3
