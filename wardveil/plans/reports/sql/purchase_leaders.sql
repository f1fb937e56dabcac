WITH line AS (
    SELECT doc_id, amount, quantity,
           unnest(['country', 'vendor', 'category', 'product', 'buyer']) AS dimension,
           unnest([country_id, partner_id, categ_id, product_id, user_id]) AS group_id
    FROM erp_line
    WHERE fact = 'purchase' AND line_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
),
ranked AS (
    SELECT dimension, group_id, count(DISTINCT doc_id) AS orders,
           coalesce(sum(quantity), 0) AS units, coalesce(sum(amount), 0) AS total,
           row_number() OVER (PARTITION BY dimension ORDER BY total DESC, group_id NULLS LAST)
               AS place
    FROM line
    WHERE group_id IS NOT NULL OR dimension = 'vendor'
    GROUP BY dimension, group_id
)
SELECT dimension, place::INT AS rank_no, group_id,
       CASE dimension
           WHEN 'vendor' THEN (SELECT partner_name FROM res_partner WHERE partner_id = group_id)
           WHEN 'buyer' THEN (SELECT login_name FROM user_account WHERE account_id = group_id)
           ELSE (SELECT entry_name FROM master_data WHERE entity = dimension AND row_id = group_id)
       END AS label,
       orders, if(dimension IN ('country', 'vendor'), NULL, units)::DOUBLE AS quantity,
       total::DOUBLE AS spend
FROM ranked
WHERE place <= 10
