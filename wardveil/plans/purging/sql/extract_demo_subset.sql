WITH picked AS (
    SELECT person_id, uuid
    FROM person
    WHERE is_patient
    QUALIFY row_number() OVER (ORDER BY uuid, person_id) <= ceil(count(*) OVER () / 10)
)
SELECT person_id,
       (SELECT count(*) FROM person_name n WHERE n.person_id = p.person_id) AS name_count,
       (SELECT count(*) FROM patient_identifier WHERE patient_id = person_id) AS identifier_count,
       (SELECT count(*) FROM encounter WHERE patient_id = person_id) AS encounter_count,
       (SELECT coalesce(sum(len(obs)), 0)::BIGINT FROM encounter WHERE patient_id = person_id)
           AS obs_count,
       (SELECT count(*) FROM lab_person l WHERE l.uuid = p.uuid) AS lab_count,
       (SELECT count(DISTINCT partner_id)
        FROM res_partner JOIN patient_identifier ON identifier = partner_ref
        WHERE patient_id = person_id) AS partner_count
FROM picked p
