WITH per_column AS (
    SELECT table_name, count(id) AS rows_read, count(DISTINCT id) AS rows_staged,
           count(DISTINCT id) FILTER (value IS NULL) AS null_cells, max(id) AS max_id
    FROM ${source_columns} LEFT JOIN ${source_cells} USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT table_name, rows_read, rows_staged, sum(null_cells)::BIGINT AS null_cells, max_id FROM per_column GROUP BY ALL
