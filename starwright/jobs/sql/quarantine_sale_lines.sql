WITH tested AS (
    SELECT sale_line_id, line.sale_id, line.product_id, sale.sale_id IS NOT NULL AS has_header,
           list_filter([
               if(has_header, NULL, 'no_header'),
               if(NOT has_header OR sold_at::DATE BETWEEN '2024-01-01' AND '2029-01-01', NULL, 'bad_date'),
               if(products.product_id IS NULL, 'unknown_product', NULL),
               if(has_header AND customers.customer_id IS NULL, 'unknown_customer', NULL),
               if(has_header AND employees.employee_id IS NULL, 'unknown_employee', NULL),
               if(quantity IS NULL, 'null_quantity', NULL),
               if(unit_price IS NULL, 'null_price', NULL)
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM (SELECT DISTINCT * FROM sale_details) line
    LEFT JOIN sale_headers sale USING (sale_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN employees USING (employee_id)
)
SELECT sale_line_id, sale_id, product_id, reasons FROM tested WHERE len(reasons) > 0
