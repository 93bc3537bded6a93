SELECT customer_id, customer_name, email, phone, count(*) OVER same_email AS accounts
FROM customers
WINDOW same_email AS (PARTITION BY if(rtrim(email, ' ') != '', 'email ' || lower(rtrim(email, ' ')), customer_id::TEXT))
QUALIFY customer_id = min(customer_id) OVER same_email
