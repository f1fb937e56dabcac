WITH line AS (
    SELECT amount, quantity,
           unnest(['product_revenue', 'product_units', 'category_revenue']) AS ranking,
           unnest([product_id, product_id, categ_id]) AS group_id
    FROM erp_line
    WHERE fact = 'sale' AND doc_state NOT IN ('draft', 'sent', 'cancel')
      AND line_date::DATE BETWEEN '2022-08-17' AND '2022-09-15'
),
grouped AS (
    SELECT ranking, group_id, coalesce(sum(quantity), 0) AS sold, count(*) AS line_count,
           coalesce(sum(amount), 0) AS total, if(ranking = 'product_units', sold, total) AS score
    FROM line
    GROUP BY ranking, group_id
)
SELECT ranking,
       row_number() OVER (PARTITION BY ranking ORDER BY score DESC, group_id NULLS LAST)::INT
           AS rank_no,
       group_id, entry_name AS label, sold::DOUBLE AS units, line_count, total::DOUBLE AS revenue
FROM grouped
LEFT JOIN master_data ON entity = split_part(ranking, '_', 1) AND row_id = group_id
QUALIFY rank_no <= 10
