-- A member's first state is that of its extract. An export that lacks it keeps its values and makes it inactive.
WITH listed AS (
    SELECT 'dim_customer' AS table_name, customer_id AS member_id, snapshot_at, snapshot_row_id,
           [customer_name, email, phone, address, city, postal_code] AS state
    FROM (FROM customers UNION ALL BY NAME FROM customer_snapshots)
    UNION ALL
    SELECT 'dim_employee', employee_id, snapshot_at, snapshot_row_id,
           [employee_name, job_title, email, phone, hired_at::TEXT]
    FROM (FROM employees UNION ALL BY NAME FROM employee_snapshots)
    UNION ALL
    SELECT 'dim_supplier', supplier_id, snapshot_at, snapshot_row_id, [supplier_name, contact, phone, address]
    FROM (FROM suppliers UNION ALL BY NAME FROM supplier_snapshots)
    UNION ALL
    SELECT 'dim_carrier', carrier_id, snapshot_at, snapshot_row_id, [carrier_name, contact, phone, email]
    FROM (FROM carriers UNION ALL BY NAME FROM carrier_snapshots)
), exports AS MATERIALIZED (
    SELECT table_name, member_id, coalesce(snapshot_at, TIMESTAMP '2025-01-01') AS taken, state
    FROM listed
    WHERE snapshot_at IS NULL OR snapshot_at > '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY table_name, member_id, snapshot_at ORDER BY snapshot_row_id DESC) = 1
), steps AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY table_name, member_id ORDER BY taken) AS changed
    FROM (SELECT table_name, member_id, min(taken) AS created_at FROM exports GROUP BY 1, 2)
    JOIN (SELECT DISTINCT table_name, taken FROM exports) USING (table_name)
    LEFT JOIN exports USING (table_name, member_id, taken)
)
SELECT table_name, member_id, arg_max(state, taken)[1] AS member_name, arg_max(state IS NOT NULL, taken) AS is_active,
       created_at, max(taken) FILTER (changed AND taken > created_at) AS modified_at
FROM steps
GROUP BY table_name, member_id, created_at
