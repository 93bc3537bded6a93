SELECT inventory_id, product_id, reading_date, quantity,
       CASE WHEN received_at < '2025-01-01' THEN 1
            WHEN received_at < '2025-04-01' AND updated_at > '2025-01-01' THEN 2
            WHEN updated_at > '2025-04-01' THEN 3 END AS run_no
FROM ${dated_readings}
WHERE run_no IS NOT NULL
