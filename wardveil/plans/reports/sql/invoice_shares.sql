WITH line AS (
    SELECT amount, unnest(['category', 'country', 'product', 'salesperson']) AS dimension,
           unnest([categ_id, country_id, product_id, user_id]) AS group_id
    FROM erp_line
    WHERE fact = 'invoice' AND doc_state NOT IN ('draft', 'cancel') AND amount >= 0
      AND line_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
),
grouped AS (
    SELECT dimension, group_id, sum(amount) AS total
    FROM line
    WHERE group_id IS NOT NULL
    GROUP BY ALL
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY total DESC, group_id NULLS LAST)::INT
           AS rank_no,
       group_id, total::DOUBLE AS amount,
       nullif(total, 0) / sum(total) OVER (PARTITION BY dimension) AS amount_share
FROM grouped
QUALIFY rank_no <= 10
