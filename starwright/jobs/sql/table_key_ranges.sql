SELECT table_name, row_count, min_key, max_key FROM ${publish_named_tables}
