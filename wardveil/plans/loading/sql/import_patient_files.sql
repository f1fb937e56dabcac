WITH patient_line AS (
    SELECT file_name, line_no,
           [trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' ')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS given,
           list_resize(given, 8, '') AS field,
           len(given) > 8
               OR NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS malformed
    FROM upload_line
    WHERE file_kind = 'patient' AND line_no > 1
),
new_patient AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no)
                  + (SELECT coalesce(max(person_id), 0) FROM person) AS person_id
    FROM (
        FROM patient_line
        WHERE NOT malformed AND field[1] <> '' AND regexp_full_match(field[6], '[0-9]{1,3}')
          AND lower(field[1]) NOT IN (SELECT lower(trim(identifier, ' ')) FROM patient_identifier)
        QUALIFY row_number() OVER (PARTITION BY lower(field[1]) ORDER BY file_name, line_no) = 1
    )
)
SELECT file_name, line_no,
       CASE WHEN l.malformed THEN 'malformed'
            WHEN l.field[1] = '' THEN 'blank_key'
            WHEN NOT regexp_full_match(l.field[6], '[0-9]{1,3}') THEN 'bad_value'
            WHEN person_id IS NULL THEN 'duplicate'
            ELSE 'inserted' END AS status,
       person_id, p.field[1] AS identifier, nullif(p.field[2], '') AS given_name,
       nullif(p.field[3], '') AS middle_name, nullif(p.field[4], '') AS family_name,
       nullif(upper(p.field[5][1]), '') AS gender,
       make_date(2022 - p.field[6]::INT, 9, 15) AS birthdate,
       nullif(p.field[7], '') AS district, nullif(p.field[8], '') AS province
FROM patient_line l
LEFT JOIN new_patient p USING (file_name, line_no)
