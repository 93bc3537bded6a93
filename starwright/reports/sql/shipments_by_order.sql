SELECT * EXCLUDE (sale_line_id, product_id, ship_method), count(*) OVER (PARTITION BY shipment_order_id) AS fact_rows
FROM ${load_fact_shipments}
QUALIFY row_number() OVER (
    PARTITION BY shipment_order_id ORDER BY shipment_detail_id, route_id, origin_id, destination_id
) = 1
