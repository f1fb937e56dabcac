WITH line AS (
    SELECT doc_id, amount,
           unnest(['category', 'customer', 'country', 'product', 'team', 'salesperson', 'source',
                   'medium']) AS dimension,
           unnest([categ_id, partner_id, country_id, product_id, team_id, user_id, source_id,
                   medium_id]) AS group_id
    FROM erp_line
    WHERE fact = 'sale' AND doc_state NOT IN ('draft', 'sent', 'cancel')
      AND line_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
),
ranked AS (
    SELECT dimension, group_id, count(DISTINCT doc_id) AS orders, coalesce(sum(amount), 0) AS total,
           row_number() OVER (PARTITION BY dimension ORDER BY total DESC, group_id NULLS LAST)
               AS place
    FROM line
    WHERE group_id IS NOT NULL
    GROUP BY dimension, group_id
)
SELECT dimension, place::INT AS rank_no, group_id,
       CASE dimension
           WHEN 'customer' THEN (SELECT partner_name FROM res_partner WHERE partner_id = group_id)
           WHEN 'salesperson' THEN (SELECT login_name FROM user_account WHERE account_id = group_id)
           ELSE (SELECT entry_name FROM master_data WHERE entity = dimension AND row_id = group_id)
       END AS label,
       orders, total::DOUBLE AS revenue
FROM ranked
WHERE place <= 10
