WITH observation AS (
    SELECT encounter_id, patient_id, generate_subscripts(obs, 1)::INT AS obs_pos, unnest(obs) AS o
    FROM encounter
),
result AS (
    SELECT encounter_id, obs_pos, o.value_numeric AS value, gender,
           (o.obs_datetime::DATE - birthdate) / 365 AS age,
           (SELECT min(ref_id) FROM master_data m
            WHERE entity = 'external_reference' AND m.uuid = o.concept_uuid) AS test_id
    FROM observation
    LEFT JOIN person ON person_id = patient_id
    WHERE o.value_numeric IS NOT NULL AND o.date_voided IS NULL
)
SELECT encounter_id, obs_pos, test_id, row_id AS limit_id,
       CASE WHEN row_id IS NULL THEN 'no_range'
            WHEN isnan(value) OR value < limits.low_valid OR value > limits.high_valid
                THEN 'invalid'
            WHEN value < limits.low_normal THEN 'low'
            WHEN value > limits.high_normal THEN 'high'
            ELSE 'normal' END AS flag
FROM result
LEFT JOIN (FROM master_data WHERE entity = 'result_limit')
       ON ref_id = test_id
      AND (limits.gender IS NULL OR limits.gender = gender)
      AND age >= coalesce(limits.min_age, '-inf') AND age < coalesce(limits.max_age, 'inf')
QUALIFY row_number() OVER (PARTITION BY encounter_id, obs_pos ORDER BY row_id) = 1
