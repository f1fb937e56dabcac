WITH name_word AS (
    SELECT DISTINCT person_id, lower(word) AS word
    FROM (
        SELECT person_id, unnest(regexp_extract_all(name, '[\pL\pM\p{Nd}]+')) AS word
        FROM (SELECT person_id, unnest([given_name, middle_name, family_name]) AS name FROM person_name
              UNION ALL
              SELECT person_id, a.attr_value
              FROM (SELECT person_id, unnest(attributes) AS a FROM person)
              WHERE lower(a.type_name)
                    IN ('primaryrelative', 'givennamelocal', 'middlenamelocal', 'familynamelocal'))
    )
    WHERE length(word) > 1
),
note AS (
    FROM (SELECT encounter_id, patient_id, generate_subscripts(obs, 1)::INT AS obs_pos,
                 regexp_extract_all(unnest(obs).value_text, '[\pL\pM\p{Nd}]+|[^\pL\pM\p{Nd}]') AS pieces
          FROM encounter)
    WHERE pieces IS NOT NULL
),
redacted AS (
    SELECT encounter_id, obs_pos, count(word) AS hits,
           string_agg(if(word IS NULL, piece, '***'), '' ORDER BY place) AS text
    FROM (SELECT *, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM note)
    LEFT JOIN name_word ON person_id = patient_id AND word = lower(piece)
    GROUP BY ALL
)
SELECT encounter_id, obs_pos, coalesce(text, '') AS value_text, coalesce(hits, 0)::INT AS redactions
FROM note
LEFT JOIN redacted USING (encounter_id, obs_pos)
