SELECT shipment_order_id, route_id, estimate AS estimated_hours,
       if(actual_hours < 1 OR actual_hours > 240, estimate, actual_hours) AS actual_hours
FROM ${described_orders}
JOIN (SELECT *, if(estimated_hours > 168, 72, estimated_hours) AS estimate FROM routes) USING (carrier_id)
