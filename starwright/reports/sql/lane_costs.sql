SELECT lower(rtrim(origin, ' ')) AS origin_key, lower(rtrim(city, ' ')) AS destination_key,
       count(*) AS order_count, count(*) FILTER (is_express) AS express_count,
       sum((20000 + 1000 * estimated_hours::BIGINT) // if(is_express, 1, 2))::DECIMAL(38, 2)
           AS total_cost
FROM ${shipped_orders}
JOIN (SELECT * FROM routes QUALIFY route_id = min(route_id) OVER (PARTITION BY carrier_id)) USING (carrier_id)
JOIN (SELECT * FROM shipment_details
      QUALIFY shipment_detail_id = min(shipment_detail_id) OVER (PARTITION BY shipment_order_id))
      USING (shipment_order_id)
GROUP BY 1, 2
