-- The fastest walk of each length, up to the number of places; the best of those is the fastest chain.
WITH RECURSIVE legs AS (
    SELECT route_id, carrier_id, lower(rtrim(origin, ' ')) AS source, lower(rtrim(destination, ' ')) AS target,
           estimated_hours
    FROM routes
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND estimated_hours > 0
), walks (origin_key, destination_key, legs, best_hours) AS (
    SELECT DISTINCT source, source, 0, 0::BIGINT FROM legs
    UNION ALL
    SELECT origin_key, target, walks.legs + 1, min(best_hours + estimated_hours)
    FROM walks JOIN legs ON source = destination_key
    WHERE walks.legs < (SELECT count(DISTINCT source) FROM legs)
    GROUP BY 1, 2, 3
), fastest AS (
    SELECT * FROM walks
    QUALIFY row_number() OVER (PARTITION BY origin_key, destination_key ORDER BY best_hours, legs) = 1
), parcels AS (
    SELECT shipment_detail_id, origin_key, lower(rtrim(city, ' ')) AS destination_key
    FROM shipment_details
    JOIN shipment_orders USING (shipment_order_id)
    JOIN (SELECT carrier_id, arg_min(source, route_id) AS origin_key FROM legs GROUP BY 1) USING (carrier_id)
    WHERE city IS NOT NULL
)
SELECT parcels.*, best_hours, legs FROM parcels LEFT JOIN fastest USING (origin_key, destination_key)
