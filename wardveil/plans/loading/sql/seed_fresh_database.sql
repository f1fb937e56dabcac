WITH line AS (
    SELECT file_name, line_no,
           [trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' ')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS given,
           list_resize(given, 4, '') AS field,
           len(given) > 4
               OR NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS malformed
    FROM upload_line
    WHERE file_kind = 'staff' AND line_no > 1
),
new_staff AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS place,
           place + (SELECT coalesce(max(person_id), 0) FROM person) AS person_id,
           1::BIGINT AS creator, TIMESTAMP '2022-09-15' AS date_created
    FROM (
        FROM line
        WHERE NOT malformed AND field[1] <> ''
          AND NOT EXISTS (FROM user_account WHERE account_kind = 'clinical_user'
                          AND lower(login_name) = lower(field[1]))
        QUALIFY row_number() OVER (PARTITION BY lower(field[1]) ORDER BY file_name, line_no) = 1
    )
)
SELECT file_name, line_no,
       CASE WHEN l.malformed THEN 'malformed'
            WHEN l.field[1] = '' THEN 'blank_key'
            WHEN place IS NULL THEN 'duplicate'
            ELSE 'inserted' END AS status,
       person_id,
       place + (SELECT coalesce(max(person_name_id), 0) FROM person_name) AS person_name_id,
       place + (SELECT coalesce(max(account_id), 0) FROM user_account) AS account_id,
       s.field[1] AS login_name, upper(s.field[1]) AS provider_identifier,
       nullif(s.field[2], '') AS given_name, nullif(s.field[3], '') AS family_name,
       nullif(s.field[4], '') AS gender,
       sha256('person_id|' || person_id || '|' || file_name || '|' || line_no)[:32]::UUID::VARCHAR
           AS uuid,
       creator, date_created
FROM line l
LEFT JOIN new_staff s USING (file_name, line_no)
