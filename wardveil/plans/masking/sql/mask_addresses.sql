WITH address AS (
    SELECT person_id, generate_subscripts(addresses, 1) AS pos, unnest(addresses) AS a FROM person
)
SELECT person_id, pos::INT AS pos,
       'address1-' || person_id AS address1, 'address2-' || person_id AS address2,
       a.district, a.province, NULL::VARCHAR AS latitude, NULL::VARCHAR AS longitude,
       a.preferred, a.voided,
       TIMESTAMP '2022-09-15' AS date_created, TIMESTAMP '2022-09-15' AS date_voided
FROM address
