WITH line AS (
    SELECT amount, quantity, unnest(['product', 'category']) AS dimension,
           unnest([product_id, categ_id]) AS group_id
    FROM erp_line
    WHERE fact = 'sale' AND doc_state NOT IN ('draft', 'sent', 'cancel')
      AND line_date::DATE BETWEEN '2022-08-17' AND '2022-09-15'
),
grouped AS (
    SELECT dimension, group_id, coalesce(sum(quantity), 0) AS sold,
           coalesce(sum(amount), 0) AS total
    FROM line
    GROUP BY dimension, group_id
)
SELECT dimension, group_id, entry_name AS label, sold::DOUBLE AS units, total::DOUBLE AS revenue
FROM grouped
LEFT JOIN master_data ON entity = dimension AND row_id = group_id
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY total DESC, group_id NULLS LAST) = 1
