-- Shipment orders with their status and method in compared form, and their delivery if they have one.
SELECT *, shipped_at::DATE AS ship_date, date_trunc('month', shipped_at)::DATE AS month_start,
       lower(rtrim(ship_status, ' ')) AS status_key,
       coalesce(lower(rtrim(ship_method, ' ')) = 'express', false) AS is_express,
       CASE WHEN status_key = 'entregado' THEN delivered_at END AS delivery,
       ((epoch_us(delivery) - epoch_us(shipped_at)) // 3600000000)::INT AS actual_hours
FROM shipment_orders
