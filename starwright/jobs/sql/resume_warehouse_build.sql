SELECT table_name, if(table_name IN ('fact_inventory', 'fact_shipments'), 2, 1) AS finished_in, row_count
FROM ${table_row_counts}
