WITH buyers AS (
    SELECT customer_id, count(*) AS line_count, sum(total) AS revenue
    FROM ${dated_sales} JOIN products USING (product_id) JOIN employees USING (employee_id)
    ANTI JOIN customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY 1
), accounts AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_at, snapshot_row_id DESC) = 1
)
SELECT customer_id, if(snapshot_at IS NULL, 'Desconocido', customer_name) AS customer_name, email, city,
       snapshot_at AS completed_at, line_count, revenue
FROM buyers LEFT JOIN accounts USING (customer_id)
