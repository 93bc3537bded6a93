WITH mentions AS (
    SELECT 1 AS stage, city, postal_code FROM shipment_details
    UNION ALL SELECT 2, origin, NULL FROM routes
    UNION ALL SELECT 3, destination, NULL FROM routes
), places AS (
    SELECT stage, lower(rtrim(city, ' ')) AS city_key, lower(rtrim(postal_code, ' ')) AS postal_key,
           min(city) AS city, min(postal_code) AS postal_code
    FROM mentions
    WHERE city IS NOT NULL
    GROUP BY 1, 2, 3
), first_seen AS (
    SELECT * FROM places QUALIFY stage = min(stage) OVER (PARTITION BY city_key)
)
SELECT row_number() OVER (ORDER BY stage, city_key, postal_key NULLS FIRST) AS location_id,
       city, postal_code, 'Colombia' AS country,
       CASE WHEN city_key IN ('bogotá', 'medellín') THEN 'Andina'
            WHEN city_key = 'cali' THEN 'Pacífica'
            WHEN city_key IN ('barranquilla', 'cartagena') THEN 'Caribe'
            ELSE 'Otra' END AS region
FROM first_seen
