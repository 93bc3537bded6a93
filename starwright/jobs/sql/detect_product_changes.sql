SELECT product_id, latest.product_name, latest.description, latest.category, latest.price,
       if(known.product_id IS NULL, 'NUEVO', 'ACTUALIZADO') AS change_type
FROM ${latest_changes} latest LEFT JOIN products known USING (product_id)
WHERE known.product_id IS NULL
   OR lower(rtrim(latest.product_name, ' ')) != lower(rtrim(known.product_name, ' '))
   OR lower(rtrim(latest.description, ' ')) != lower(rtrim(known.description, ' '))
   OR lower(rtrim(latest.category, ' ')) != lower(rtrim(known.category, ' '))
   OR latest.price != known.price
