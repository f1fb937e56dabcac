WITH line AS (
    SELECT file_name, line_no,
           [trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' ')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS given,
           list_resize(given, 8, '') AS field,
           len(given) > 8
               OR NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS malformed
    FROM upload_line
    WHERE file_kind = 'range' AND line_no > 1
),
judged AS (
    SELECT *,
           (SELECT min(ref_id) FROM master_data
            WHERE entity = 'external_reference' AND uuid = field[1]) AS test_id,
           CASE WHEN malformed THEN 'malformed'
                WHEN field[1] = '' THEN 'blank_key'
                WHEN NOT EXISTS (FROM master_data WHERE entity = 'external_reference'
                                 AND uuid = field[1] AND ref_id IS NOT NULL) THEN 'unknown_key'
                WHEN NOT list_bool_and([regexp_full_match(b, '(-?[0-9]+(\.[0-9]+)?)?')
                                        FOR b IN field[3:8]]) THEN 'bad_value'
                ELSE 'inserted' END AS status
    FROM line
),
good AS (
    SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS place, test_id,
           nullif(upper(field[2][1]), '') AS gender,
           coalesce(try_cast(field[3] AS DOUBLE), 0) AS min_age,
           try_cast(field[4] AS DOUBLE) AS max_age,
           try_cast(field[5] AS DOUBLE) AS low_normal, try_cast(field[6] AS DOUBLE) AS high_normal,
           try_cast(field[7] AS DOUBLE) AS low_valid, try_cast(field[8] AS DOUBLE) AS high_valid
    FROM judged
    WHERE status = 'inserted'
)
SELECT file_name, line_no, status,
       place + (SELECT coalesce(max(row_id), 0) FROM master_data WHERE entity = 'result_limit')
           AS limit_id,
       good.test_id, if(place IS NULL, NULL, 4) AS result_type_id, gender,
       min_age, max_age, low_normal, high_normal, low_valid, high_valid
FROM judged
LEFT JOIN good USING (file_name, line_no)
