SELECT shipment_order_id, sale_id, customer_id, sold_at, shipped_at,
       ((epoch_us(shipped_at) - epoch_us(sold_at)) // 60000000)::INT AS wait_minutes
FROM shipment_orders JOIN sale_headers USING (sale_id)
WHERE shipped_at BETWEEN sold_at AND sold_at + INTERVAL 72 HOUR
