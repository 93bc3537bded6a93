-- The first run of an empty warehouse inserts every member.
SELECT table_name, TIMESTAMP '2025-07-01' AS last_load_at, NULL::BIGINT AS last_id, rows_inserted,
       0::BIGINT AS rows_updated
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS rows_inserted FROM customers
    UNION ALL SELECT 'dim_employee', count(*) FROM employees
    UNION ALL SELECT 'dim_supplier', count(*) FROM suppliers
    UNION ALL SELECT 'dim_carrier', count(*) FROM carriers
)
