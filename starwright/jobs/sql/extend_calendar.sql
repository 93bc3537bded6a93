-- The facts are those of a full load under the longer calendar.
WITH days AS (
    SELECT day::DATE AS calendar_date, (row_number() OVER (ORDER BY day))::INT AS date_key,
           (1 + count(*) FILTER (dayofweek(day) = 0 AND dayofyear(day) > 1)
                OVER (PARTITION BY year(day) ORDER BY day))::INT AS week_no,
           (dayofweek(day) + 1)::INT AS weekday_no, 'Trimestre ' || quarter(day) || ' de ' || year(day) AS quarter_label,
           strftime(day, '%m-%d') IN ('01-01', '05-01', '07-20', '12-25') AS is_holiday
    FROM generate_series(DATE '2024-01-01', DATE '2029-07-01', INTERVAL 1 DAY) calendar (day)
), lines AS (
    FROM (SELECT DISTINCT * FROM sale_details) JOIN sale_headers USING (sale_id)
    SEMI JOIN products USING (product_id) SEMI JOIN customers USING (customer_id)
), locations AS MATERIALIZED ${load_dim_location},
shipments AS (
    SELECT ship_date, (shipped_at + to_hours(estimated_hours))::DATE AS due_date, delivery::DATE AS delivery_date
    FROM ${described_orders}
    JOIN lines USING (sale_id)
    JOIN shipment_details parcel USING (shipment_order_id)
    JOIN routes USING (carrier_id)
    JOIN carriers USING (carrier_id)
    JOIN locations source ON lower(rtrim(source.city, ' ')) = lower(rtrim(origin, ' '))
    JOIN locations target ON lower(rtrim(target.city, ' ')) = lower(rtrim(parcel.city, ' '))
    WHERE ship_date BETWEEN '2024-01-01' AND '2029-07-01' AND due_date BETWEEN '2024-01-01' AND '2029-07-01'
), uses AS (
    SELECT 'sold' AS role, sold_at::DATE AS calendar_date FROM lines SEMI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'counted', updated_at::DATE FROM (SELECT DISTINCT * FROM stock_readings) SEMI JOIN products USING (product_id)
    UNION ALL SELECT unnest(['shipped', 'due', 'delivered']), unnest([ship_date, due_date, delivery_date]) FROM shipments
)
SELECT days.*, count(*) FILTER (role = 'sold') AS sales_rows, count(*) FILTER (role = 'counted') AS inventory_rows,
       count(*) FILTER (role = 'shipped') AS shipped_rows, count(*) FILTER (role = 'due') AS due_rows,
       count(*) FILTER (role = 'delivered') AS delivered_rows
FROM days LEFT JOIN uses USING (calendar_date)
GROUP BY ALL
