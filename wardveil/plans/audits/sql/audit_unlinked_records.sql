WITH patient AS (
    SELECT person_id, uuid,
           CASE WHEN person_id NOT IN (SELECT patient_id FROM patient_identifier)
                    THEN 'no_identifier'
                WHEN person_id NOT IN (SELECT person_id FROM person_name
                                       WHERE preferred = 1 AND voided = 0) THEN 'no_name'
                WHEN coalesce(len(addresses), 0) = 0 THEN 'no_address' END AS lack
    FROM person
    WHERE is_patient
),
candidate AS (
    SELECT db_name, key, min(person_id) AS person_id, arg_min_null(lack, person_id) AS lack,
           count(*) > count(lack) AS any_linkable
    FROM (SELECT 'lab' AS db_name, uuid AS key, person_id, lack FROM patient
          UNION ALL
          SELECT 'erp', identifier, person_id, lack
          FROM patient JOIN patient_identifier ON patient_id = person_id)
    GROUP BY db_name, key
),
record AS (
    SELECT 'lab' AS db_name, lab_person_id AS record_id, uuid AS key
    FROM lab_person
    WHERE lab_patient_id IS NOT NULL
    UNION ALL
    SELECT 'erp', partner_id, partner_ref FROM res_partner
)
SELECT db_name, record_id, person_id,
       CASE WHEN key IS NULL THEN 'no_key' WHEN person_id IS NULL THEN 'no_patient' ELSE lack END
           AS reason
FROM record
LEFT JOIN candidate USING (db_name, key)
WHERE any_linkable IS NOT TRUE
