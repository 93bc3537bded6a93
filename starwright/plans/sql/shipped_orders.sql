-- The described orders that left on a day of the calendar.
SELECT * FROM ${described_orders} WHERE ship_date BETWEEN '2024-01-01' AND '2029-01-01'
