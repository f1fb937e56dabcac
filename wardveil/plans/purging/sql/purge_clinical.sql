WITH staff AS (
    SELECT 1 AS person_id
    UNION SELECT person_id FROM user_account WHERE account_kind = 'clinical_user'
    UNION SELECT person_id FROM person WHERE is_provider
)
SELECT 'person' AS kind, person_id AS row_id, false AS is_patient,
       if(person_id = 1, coalesce(len(addresses), 0), 0)::INT AS address_count,
       if(person_id = 1, coalesce(len(attributes), 0), 0)::INT AS attribute_count,
       NULL::VARCHAR AS bed_status
FROM person SEMI JOIN staff USING (person_id)
UNION ALL
SELECT 'name', person_name_id, NULL, NULL, NULL, NULL
FROM person_name SEMI JOIN staff USING (person_id)
UNION ALL
SELECT DISTINCT 'event', event_id, NULL, NULL, NULL, NULL
FROM event_records
WHERE db_name = 'clinical' AND coalesce(lower(category), '') NOT IN ('patient', 'encounter')
UNION ALL
SELECT 'marker', row_id, NULL, NULL, NULL, NULL
FROM master_data
WHERE entity = 'marker' AND db_name = 'clinical'
  AND coalesce(entry_name, '') NOT ILIKE '%feed/patient/recent%'
UNION ALL
SELECT 'bed', row_id, NULL, NULL, NULL, 'AVAILABLE' FROM master_data WHERE entity = 'bed'
