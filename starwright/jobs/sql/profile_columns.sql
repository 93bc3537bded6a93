WITH cells AS (
    SELECT *, CASE data_type WHEN 'string' THEN NULL
                             WHEN 'timestamp_ntz' THEN epoch_us(try_cast(value AS TIMESTAMP))
                             ELSE try_cast(value AS DECIMAL(38, 2)) END AS magnitude,
           if(data_type = 'timestamp_ntz', left(value, 19), value) AS shown
    FROM ${source_columns} LEFT JOIN ${source_cells} USING (table_name, column_name)
)
SELECT table_name, column_name, data_type,
       ((20000 * (count(id) - count(value)) + count(id)) // nullif(2 * count(id), 0) * 0.01)::DECIMAL(5, 2) AS null_pct,
       count(DISTINCT value) AS distinct_count,
       arg_min(shown, magnitude) AS min_value, arg_max(shown, magnitude) AS max_value
FROM cells
GROUP BY 1, 2, 3
