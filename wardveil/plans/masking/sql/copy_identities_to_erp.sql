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
holder AS (
    SELECT DISTINCT ON (held.identifier) held.identifier AS partner_ref, i.*
    FROM identity i
    JOIN patient_identifier held ON held.patient_id = i.person_id
    ORDER BY held.identifier, i.person_id
)
SELECT partner_id, person_id, identifier AS partner_ref,
       concat(given_name, ' ', middle_name, ' ', family_name) AS partner_name,
       '' AS local_name, holder.birthdate
FROM res_partner JOIN holder USING (partner_ref)
UNION ALL
SELECT partner_id, NULL, NULL, partner_name, local_name, birthdate
FROM res_partner ANTI JOIN holder USING (partner_ref)
