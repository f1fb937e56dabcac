WITH checked AS (
    SELECT 1 AS place, person_id::VARCHAR AS value,
           person_id IN (SELECT person_id FROM person) AS found
    FROM person_name
    UNION ALL
    SELECT 2, patient_id, patient_id IN (SELECT person_id FROM person) FROM patient_identifier
    UNION ALL
    SELECT 3, patient_id, patient_id IN (SELECT person_id FROM person) FROM encounter
    UNION ALL
    SELECT 4, person_id, person_id IN (SELECT person_id FROM person) FROM user_account
    UNION ALL
    SELECT 5, uuid, uuid IN (SELECT uuid FROM person) FROM lab_person
    UNION ALL
    SELECT 6, partner_id, partner_id IN (SELECT partner_id FROM res_partner) FROM user_account
    UNION ALL
    SELECT 7, partner_id, partner_id IN (SELECT partner_id FROM res_partner) FROM erp_document
    UNION ALL
    SELECT 8, partner_id, partner_id IN (SELECT partner_id FROM res_partner) FROM erp_line
    UNION ALL
    SELECT 9, doc_id, doc_id IN (SELECT doc_id FROM erp_document) FROM erp_line
    UNION ALL
    SELECT 10, user_id, user_id IN (SELECT account_id FROM user_account) FROM erp_line
),
relationship (place, child) AS (
    VALUES (1, 'person_name.person_id'), (2, 'patient_identifier.patient_id'),
           (3, 'encounter.patient_id'), (4, 'user_account.person_id'), (5, 'lab_person.uuid'),
           (6, 'user_account.partner_id'), (7, 'erp_document.partner_id'),
           (8, 'erp_line.partner_id'), (9, 'erp_line.doc_id'), (10, 'erp_line.user_id')
)
SELECT child, count(value) AS checked_rows, count(value) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT found) AS orphan_keys
FROM relationship
LEFT JOIN checked USING (place)
GROUP BY child
