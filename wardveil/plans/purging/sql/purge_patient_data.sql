WITH staff AS (
    SELECT 1 AS person_id
    UNION SELECT person_id FROM user_account WHERE account_kind = 'clinical_user'
    UNION SELECT person_id FROM person WHERE is_provider
)
SELECT 'person' AS table_name, count(*) AS rows_before,
       count(*) FILTER (person_id IN (FROM staff)) AS rows_after
FROM person
UNION ALL
SELECT 'person_name', count(*), count(*) FILTER (person_id IN (FROM staff)) FROM person_name
UNION ALL
SELECT 'patient_identifier', count(*), 0 FROM patient_identifier
UNION ALL
SELECT 'encounter', count(*), 0 FROM encounter
UNION ALL
SELECT 'lab_person', count(*), count(*) FILTER (is_provider) FROM lab_person
UNION ALL
SELECT 'res_partner', count(*), count(*) FILTER (partner_id = 1 OR partner_id IN (
           SELECT partner_id FROM user_account WHERE account_kind = 'erp_user'))
FROM res_partner
UNION ALL
SELECT 'erp_document', count(*), 0 FROM erp_document
UNION ALL
SELECT 'erp_line', count(*), count(*) FILTER (fact IN ('quant', 'valuation')) FROM erp_line
UNION ALL
SELECT 'user_account', count(*), count(*) FROM user_account
UNION ALL
SELECT 'event_records', count(*), count(*) - count(*) FILTER (CASE db_name
           WHEN 'clinical' THEN lower(category) IN ('patient', 'encounter')
           WHEN 'lab' THEN category = 'patient'
           WHEN 'erp' THEN category = 'product' END)
FROM event_records
UNION ALL
SELECT 'master_data', count(*), count(*) - count(*) FILTER (entity = 'marker' AND CASE
           WHEN db_name = 'clinical' THEN entry_name ILIKE '%feed/patient/recent%'
           WHEN db_name IN ('lab', 'erp')
               THEN regexp_matches(entry_name, 'atomfeed/(patient|encounter)/recent') END)
FROM master_data
