WITH locations AS MATERIALIZED ${load_dim_location},
days AS (
    SELECT day::DATE AS day, (row_number() OVER (ORDER BY day))::INT AS date_key
    FROM generate_series(DATE '2024-01-01', DATE '2029-01-01', INTERVAL 1 DAY) calendar (day)
)
SELECT shipment_order_id, sale_line_id, shipment_detail_id, route_id,
       source.location_id AS origin_id, target.location_id AS destination_id,
       shipped.date_key AS ship_date_key, due.date_key AS estimated_date_key, arrived.date_key AS delivery_date_key,
       product_id, customer_id, carrier_id,
       CASE status_key WHEN 'en tránsito' THEN 2 WHEN 'entregado' THEN 3 ELSE 1 END AS status_id,
       ship_method, estimated_hours, actual_hours,
       ((20000 + 1000 * estimated_hours::BIGINT) // if(is_express, 1, 2))::DECIMAL(18, 2) AS cost
FROM ${described_orders}
JOIN sale_headers USING (sale_id)
JOIN (SELECT DISTINCT * FROM sale_details) USING (sale_id)
JOIN shipment_details parcel USING (shipment_order_id)
JOIN routes USING (carrier_id)
JOIN products USING (product_id)
JOIN customers USING (customer_id)
JOIN carriers USING (carrier_id)
JOIN locations source ON lower(rtrim(source.city, ' ')) = lower(rtrim(origin, ' '))
JOIN locations target ON lower(rtrim(target.city, ' ')) = lower(rtrim(parcel.city, ' '))
JOIN days shipped ON shipped.day = ship_date
JOIN days due ON due.day = (shipped_at + to_hours(estimated_hours))::DATE
LEFT JOIN days arrived ON arrived.day = delivery::DATE
