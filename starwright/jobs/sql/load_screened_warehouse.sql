WITH bad AS MATERIALIZED (SELECT DISTINCT table_name || member_id AS member FROM ${enforce_dimension_constraints}),
candidates AS (
    SELECT 'dim_product' AS table_name, 'products' || product_id IN (FROM bad) AS invalid, false AS blocked,
           NULL::DECIMAL(38, 2) AS amount
    FROM products
    UNION ALL SELECT 'dim_customer', 'customers' || customer_id IN (FROM bad), false, NULL FROM customers
    UNION ALL SELECT 'dim_employee', 'employees' || employee_id IN (FROM bad), false, NULL FROM employees
    UNION ALL SELECT 'dim_supplier', 'suppliers' || supplier_id IN (FROM bad), false, NULL FROM suppliers
    UNION ALL SELECT 'dim_carrier', 'carriers' || carrier_id IN (FROM bad), false, NULL FROM carriers
    UNION ALL
    SELECT 'fact_sales', total IS NULL,
           'products' || product_id IN (FROM bad) OR 'customers' || customer_id IN (FROM bad)
               OR 'employees' || employee_id IN (FROM bad), total
    FROM ${sales_facts}
    UNION ALL
    SELECT 'fact_inventory', quantity IS NULL, 'products' || product_id IN (FROM bad), quantity FROM ${inventory_facts}
    UNION ALL
    SELECT 'fact_shipments', false,
           'products' || product_id IN (FROM bad) OR 'customers' || customer_id IN (FROM bad)
               OR 'carriers' || carrier_id IN (FROM bad), cost
    FROM ${load_fact_shipments}
)
SELECT table_name, count(*) FILTER (NOT invalid AND NOT blocked) AS rows_loaded,
       count(*) FILTER (invalid) AS rows_invalid, count(*) FILTER (blocked AND NOT invalid) AS rows_blocked,
       sum(amount) FILTER (NOT invalid AND NOT blocked) AS amount_loaded,
       sum(amount) FILTER (invalid OR blocked) AS amount_rejected
FROM (SELECT unnest(['dim_product', 'dim_customer', 'dim_employee', 'dim_supplier', 'dim_carrier',
                     'fact_sales', 'fact_inventory', 'fact_shipments']) AS table_name)
LEFT JOIN candidates USING (table_name)
GROUP BY 1
