SELECT check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'identifier_per_patient' AS check_name, patient_id::VARCHAR AS key_value
    FROM patient_identifier
    UNION ALL
    SELECT 'live_identifier', lower(identifier) FROM patient_identifier WHERE voided = 0
    UNION ALL
    SELECT 'preferred_name', person_id::VARCHAR FROM person_name WHERE preferred = 1 AND voided = 0
    UNION ALL
    SELECT 'lab_uuid', uuid FROM lab_person
    UNION ALL
    SELECT 'partner_ref', partner_ref FROM res_partner
    UNION ALL
    SELECT 'lab_login', login_name FROM user_account WHERE account_kind = 'lab_login'
    UNION ALL
    SELECT 'event_id', event_id::VARCHAR FROM event_records
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
