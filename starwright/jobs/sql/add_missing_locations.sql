WITH offered AS (
    SELECT 1 AS batch_no, city, postal_code FROM shipment_details
    UNION ALL SELECT 2, city, postal_code FROM customers
), places AS (
    SELECT lower(rtrim(city, ' ')) AS city_key, lower(rtrim(postal_code, ' ')) AS postal_key, min(batch_no) AS batch_no
    FROM offered
    WHERE city IS NOT NULL
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY batch_no, city_key, postal_key NULLS FIRST) AS location_id, * FROM places
