-- Distinct stock readings taken on a day of the calendar.
SELECT DISTINCT *, updated_at::DATE AS reading_date, date_trunc('month', updated_at)::DATE AS month_start,
       CASE WHEN quantity < 0 THEN 0 WHEN quantity > 1000 THEN 100 ELSE quantity END AS repaired_quantity
FROM stock_readings
WHERE updated_at::DATE BETWEEN '2024-01-01' AND '2029-01-01'
