SELECT table_name, 1 AS finished_in, row_count FROM ${table_row_counts}
