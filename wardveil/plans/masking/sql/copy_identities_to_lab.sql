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
),
lab AS (
    SELECT *, [d.identity_data FOR d IN identities IF d.identity_type = 'ST'] AS cards
    FROM lab_person
)
SELECT lab_person_id, true AS matched, i.given_name AS first_name, i.middle_name,
       i.family_name AS last_name, i.gender, i.birthdate AS birth_date,
       i.death_date::DATE AS death_date, if(len(cards) > 0, i.identifier, NULL) AS st_identifier
FROM lab JOIN identity i USING (uuid)
UNION ALL
SELECT lab_person_id, false, first_name, middle_name, last_name, gender, birth_date, death_date,
       cards[1]
FROM lab ANTI JOIN identity USING (uuid)
