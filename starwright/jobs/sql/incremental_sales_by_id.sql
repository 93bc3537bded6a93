-- A line has one chance: the first run that sees it, since that run raises the mark to its id or beyond.
WITH marks AS (
    SELECT [0, greatest(0, max(sale_line_id) FILTER (received_at < '2025-01-01')),
            greatest(0, max(sale_line_id) FILTER (received_at < '2025-04-01'))] AS mark_before
    FROM sale_details
)
SELECT sale_line_id, sale_id, sale_date, product_id, customer_id, employee_id, quantity, unit_price,
       total::DECIMAL(18, 2) AS total,
       CASE WHEN received_at < '2025-01-01' THEN 1 WHEN received_at < '2025-04-01' THEN 2 ELSE 3 END AS run_no
FROM ${dated_sales}, marks
WHERE sale_line_id > mark_before[run_no]
