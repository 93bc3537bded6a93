-- The first sync finds no copies, so it inserts every distinct row.
WITH ids AS (
    SELECT DISTINCT 'sale_details' AS table_name, sale_line_id AS id FROM sale_details
    UNION ALL SELECT 'sale_headers', sale_id FROM sale_headers
    UNION ALL SELECT 'shipment_orders', shipment_order_id FROM shipment_orders
    UNION ALL SELECT 'shipment_details', shipment_detail_id FROM shipment_details
)
SELECT table_name, id // 10000 - (id % 10000 < 0)::INT AS range_no, 0::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) AS rows_inserted, 0::BIGINT AS rows_updated, 0::BIGINT AS rows_deleted
FROM ids
GROUP BY 1, 2
