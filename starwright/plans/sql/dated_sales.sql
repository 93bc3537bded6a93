-- Distinct sale lines with their header, sold on a day of the calendar.
SELECT line.*, sold_at, customer_id, employee_id, sold_at::DATE AS sale_date,
       date_trunc('month', sold_at)::DATE AS month_start, quantity * unit_price::DECIMAL(38, 2) AS total
FROM (SELECT DISTINCT * FROM sale_details) line
JOIN sale_headers USING (sale_id)
WHERE sold_at::DATE BETWEEN '2024-01-01' AND '2029-01-01'
