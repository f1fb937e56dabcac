WITH card AS (
    SELECT DISTINCT ON (patient_id) patient_id AS person_id, identifier
    FROM patient_identifier
    WHERE preferred = 1 AND voided = 0
    ORDER BY patient_id, patient_identifier_id
),
name AS (
    SELECT DISTINCT ON (person_id) person_id, given_name, middle_name, family_name
    FROM person_name
    WHERE preferred = 1 AND voided = 0
    ORDER BY person_id, person_name_id
),
identity AS (
    SELECT * FROM person JOIN card USING (person_id) JOIN name USING (person_id)
    WHERE len(addresses) > 0
)
SELECT DISTINCT i.uuid, held.identifier AS old_identifier, i.uuid AS old_uuid, i.identifier,
       given_name, middle_name, family_name, birthdate, death_date::DATE AS death_date, gender,
       coalesce(list_contains([a.preferred FOR a IN addresses], 1), false) AS in_lite
FROM identity i
JOIN patient_identifier held ON held.patient_id = i.person_id
