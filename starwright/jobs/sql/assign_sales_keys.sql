SELECT sale_line_id, if(received_at < '2025-01-01', 1, 2) AS batch_no,
       row_number() OVER (ORDER BY batch_no, sold_at, sale_line_id) AS sales_key
FROM ${sales_facts}
