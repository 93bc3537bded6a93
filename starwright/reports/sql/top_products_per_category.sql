SELECT date_trunc('quarter', sold_at)::DATE AS quarter_start, category_key,
       (row_number() OVER (PARTITION BY quarter_start, category_key
                           ORDER BY sum(total) DESC NULLS LAST, product_id))::INT
           AS rank_no,
       product_id, sum(quantity)::BIGINT AS units, sum(total) AS revenue
FROM ${sales_facts}
GROUP BY quarter_start, category_key, product_id
QUALIFY rank_no <= 5
