WITH owners AS (
    SELECT customer_id, lower(rtrim(email, ' ')) AS email_key,
           if(email_key NOT IN ('', 'n/a'), min(customer_id) OVER (PARTITION BY email_key), customer_id) AS survivor_id
    FROM customers
), sales AS (
    SELECT customer_id, count(*) AS lines, sum(total) AS spent FROM ${sales_facts} GROUP BY 1
), shipments AS (
    SELECT customer_id, count(*) AS shipped FROM ${load_fact_shipments} GROUP BY 1
), merged AS (
    SELECT survivor_id AS customer_id, count(*) AS accounts, coalesce(sum(lines), 0)::BIGINT AS line_count,
           coalesce(sum(shipped), 0)::BIGINT AS shipment_rows, sum(spent) AS spend
    FROM owners LEFT JOIN sales USING (customer_id) LEFT JOIN shipments USING (customer_id)
    GROUP BY 1
)
SELECT customer_id, coalesce(customer_name, 'Desconocido') AS customer_name, coalesce(email, 'N/A') AS email,
       coalesce(phone, 'N/A') AS phone, coalesce(address, 'Desconocido') AS address,
       coalesce(city, 'Desconocido') AS city, coalesce(postal_code, 'N/A') AS postal_code,
       accounts, line_count, shipment_rows, spend
FROM customers JOIN merged USING (customer_id)
