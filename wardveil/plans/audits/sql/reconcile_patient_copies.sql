WITH holder AS (
    SELECT identifier AS partner_ref, min(person_id) AS person_id
    FROM patient_identifier JOIN person ON person_id = patient_id
    GROUP BY identifier
),
record AS (
    SELECT 'lab' AS db_name, lab_person_id AS record_id, person_id,
           concat(first_name, ' ', middle_name, ' ', last_name) AS copied_name,
           birth_date AS copied_birthdate, l.gender AS copied_gender
    FROM lab_person l JOIN person USING (uuid)
    UNION ALL
    SELECT 'erp', partner_id, person_id, partner_name, birthdate, NULL
    FROM res_partner JOIN holder USING (partner_ref)
),
name AS (
    SELECT person_id,
           arg_min(concat(given_name, ' ', middle_name, ' ', family_name), person_name_id) AS name
    FROM person_name
    WHERE preferred = 1 AND voided = 0
    GROUP BY person_id
)
SELECT db_name, record_id, person_id,
       regexp_extract_all(lower(copied_name), '[^ ]+')
           <> regexp_extract_all(lower(coalesce(name, '')), '[^ ]+') AS name_differs,
       copied_birthdate IS DISTINCT FROM birthdate AS birthdate_differs,
       db_name = 'lab' AND copied_gender IS DISTINCT FROM gender AS gender_differs
FROM record
JOIN person USING (person_id)
LEFT JOIN name USING (person_id)
WHERE name_differs OR birthdate_differs OR gender_differs
