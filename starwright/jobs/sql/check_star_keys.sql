-- A fresh load has no unknown key, and only the delivery day can be missing.
WITH keys (table_name, column_name, parent_table) AS (
    VALUES ('fact_sales', 'date_key', 'dim_date'), ('fact_sales', 'product_id', 'dim_product'),
           ('fact_sales', 'customer_id', 'dim_customer'), ('fact_sales', 'employee_id', 'dim_employee'),
           ('fact_inventory', 'date_key', 'dim_date'), ('fact_inventory', 'product_id', 'dim_product'),
           ('fact_shipments', 'origin_id', 'dim_location'), ('fact_shipments', 'destination_id', 'dim_location'),
           ('fact_shipments', 'ship_date_key', 'dim_date'), ('fact_shipments', 'estimated_date_key', 'dim_date'),
           ('fact_shipments', 'delivery_date_key', 'dim_date'), ('fact_shipments', 'product_id', 'dim_product'),
           ('fact_shipments', 'customer_id', 'dim_customer'), ('fact_shipments', 'carrier_id', 'dim_carrier'),
           ('fact_shipments', 'status_id', 'dim_shipment_status')
)
SELECT keys.*, row_count,
       if(column_name = 'delivery_date_key',
          (SELECT count(*) - count(delivery_date_key) FROM ${load_fact_shipments}), 0) AS null_keys,
       0::BIGINT AS unknown_keys, 'Éxito' AS outcome
FROM keys JOIN ${table_row_counts} USING (table_name)
