WITH sales AS (
    SELECT sale_id, count(sale_line_id) AS line_count, sum(quantity * unit_price::DECIMAL(38, 2)) AS line_total,
           max(sale_total) AS recorded, recorded - line_total AS difference,
           CASE WHEN count(sale_headers.sale_id) = 0 THEN 'no_header'
                WHEN line_count = 0 THEN 'no_lines'
                WHEN recorded IS NULL OR bool_or(quantity IS NULL OR unit_price IS NULL) THEN 'missing_value'
                WHEN difference != 0 THEN 'mismatch' END AS issue
    FROM sale_headers FULL JOIN (SELECT DISTINCT * FROM sale_details WHERE sale_id IS NOT NULL) USING (sale_id)
    GROUP BY 1
)
SELECT sale_id, line_count, line_total, recorded AS sale_total, difference, issue FROM sales WHERE issue IS NOT NULL
