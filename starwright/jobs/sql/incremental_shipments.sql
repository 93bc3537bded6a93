SELECT shipment_order_id, ship_date, delivery::DATE AS delivery_date, actual_hours,
       1 + (shipped_at >= '2025-01-01')::INT + (shipped_at >= '2025-04-01')::INT AS inserted_run,
       CASE WHEN inserted_run < 3 AND delivery >= '2025-04-01' THEN 3
            WHEN inserted_run < 2 AND delivery >= '2025-01-01' THEN 2 END
           AS updated_run
FROM ${shipped_orders}
