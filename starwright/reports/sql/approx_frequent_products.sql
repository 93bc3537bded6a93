SELECT product_id, count(*) AS lines_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM sale_details
WHERE product_id IS NOT NULL
GROUP BY 1
QUALIFY lines_estimate * 200 >= total_lines
