WITH RECURSIVE link AS (
    SELECT DISTINCT entry_name AS child, entry_value AS parent
    FROM master_data
    WHERE entity = 'foreign_key' AND db_name = 'erp' AND entry_name IS NOT NULL
),
reached AS (
    SELECT root, root AS table_name, 0 AS hops
    FROM unnest(['mail_message', 'mail_followers', 'res_partner']) AS roots (root)
    UNION
    SELECT root, child, hops + 1
    FROM reached JOIN link ON parent = table_name
    WHERE hops < (SELECT count(*) FROM link)
)
SELECT root, table_name, min(hops) AS hops,
       CASE table_name
           WHEN 'res_partner' THEN (SELECT count(*) FROM res_partner)
           WHEN 'erp_document' THEN (SELECT count(*) FROM erp_document)
           WHEN 'erp_line' THEN (SELECT count(*) FROM erp_line)
           WHEN 'user_account'
               THEN (SELECT count(*) FROM user_account WHERE account_kind = 'erp_user')
       END AS rows_removed
FROM reached
GROUP BY root, table_name
