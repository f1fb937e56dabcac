WITH gone AS (
    SELECT person_id, person_id AS patient_id, uuid
    FROM person
    ANTI JOIN (FROM user_account WHERE account_kind = 'clinical_user') USING (person_id)
    WHERE is_patient AND voided = 1 AND NOT is_provider AND person_id <> 1
),
retired AS (
    SELECT identifier FROM patient_identifier SEMI JOIN gone USING (patient_id)
    EXCEPT
    SELECT identifier FROM patient_identifier ANTI JOIN gone USING (patient_id)
),
partner AS (
    SELECT partner_id
    FROM res_partner
    ANTI JOIN (FROM user_account WHERE account_kind = 'erp_user') USING (partner_id)
    WHERE partner_id <> 1 AND partner_ref IN (FROM retired)
)
SELECT 'person' AS table_name, person_id AS row_id FROM gone
UNION ALL
SELECT 'person_name', person_name_id FROM person_name SEMI JOIN gone USING (person_id)
UNION ALL
SELECT 'patient_identifier', patient_identifier_id
FROM patient_identifier SEMI JOIN gone USING (patient_id)
UNION ALL
SELECT 'encounter', encounter_id FROM encounter SEMI JOIN gone USING (patient_id)
UNION ALL
SELECT 'lab_person', lab_person_id FROM lab_person SEMI JOIN gone USING (uuid) WHERE NOT is_provider
UNION ALL
SELECT 'res_partner', partner_id FROM partner
UNION ALL
SELECT 'erp_document', doc_id FROM erp_document SEMI JOIN partner USING (partner_id)
UNION ALL
SELECT 'erp_line', line_id FROM erp_line SEMI JOIN partner USING (partner_id)
