WITH identity AS (
    SELECT lab_person_id, lab_patient_id,
           generate_subscripts(identities, 1) AS pos, unnest(identities) AS i
    FROM lab_person
),
address AS (
    SELECT lab_person_id, generate_subscripts(address_lines, 1) AS pos, unnest(address_lines) AS a
    FROM lab_person
)
SELECT lab_person_id, 'identity' AS kind, pos::INT AS pos, i.identity_type AS detail_type,
       if(i.identity_type = 'PRIMARYRELATIVE',
          concat('PRIMARYRELATIVE-', lab_patient_id), i.identity_data) AS detail_value
FROM identity
UNION ALL
SELECT lab_person_id, 'address', pos::INT, a.level_name,
       if(a.level_name = 'level1' AND a.line_value IS NOT NULL,
          'address1-' || lab_person_id, a.line_value)
FROM address
