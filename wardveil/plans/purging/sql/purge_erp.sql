SELECT 'partner' AS kind, partner_id AS row_id, partner_name AS label, 0 AS address_count
FROM res_partner
WHERE partner_id = 1
   OR partner_id IN (SELECT partner_id FROM user_account WHERE account_kind = 'erp_user')
UNION ALL
SELECT 'line', line_id, fact, NULL FROM erp_line WHERE fact IN ('quant', 'valuation')
UNION ALL
SELECT DISTINCT 'event', event_id, category, NULL
FROM event_records
WHERE db_name = 'erp' AND category IS DISTINCT FROM 'product'
UNION ALL
SELECT 'marker', row_id, entry_name, NULL
FROM master_data
WHERE entity = 'marker' AND db_name = 'erp'
  AND NOT regexp_matches(coalesce(entry_name, ''), 'atomfeed/(patient|encounter)/recent')
