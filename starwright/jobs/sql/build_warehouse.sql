-- Cleansing changes values, not counts.
SELECT * FROM ${table_row_counts}
