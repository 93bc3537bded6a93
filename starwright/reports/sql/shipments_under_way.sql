SELECT carrier_id, day::DATE AS report_date, count(*) AS open_orders
FROM ${described_orders}
JOIN generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) days (day)
  ON day >= ship_date AND day < coalesce(delivered_at::DATE, DATE '9999-12-31')
WHERE carrier_id IS NOT NULL AND status_key IS DISTINCT FROM 'cancelado'
GROUP BY 1, 2
