WITH line AS (
    SELECT file_name, line_no,
           [trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' ')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS given,
           list_resize(given, 3, '') AS field,
           len(given) > 3
               OR NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS malformed
    FROM upload_line
    WHERE file_kind = 'link' AND line_no > 1
),
resolved AS (
    SELECT file_name, line_no, field[1] AS kind,
           malformed OR kind NOT IN ('user_role', 'location_tag', 'role_privilege') AS unreadable,
           CASE field[1]
               WHEN 'user_role' THEN (
                   SELECT min(account_id) FROM user_account
                   WHERE account_kind = 'clinical_user' AND lower(login_name) = lower(field[2]))
               WHEN 'location_tag' THEN (
                   SELECT min(row_id) FROM master_data
                   WHERE entity = 'location'
                     AND lower(field[2]) IN (lower(entry_name), lower(uuid)))
               ELSE (
                   SELECT min(row_id) FROM master_data
                   WHERE entity = 'role' AND lower(entry_name) = lower(field[2]))
           END AS left_id,
           (SELECT min(row_id) FROM master_data
            WHERE lower(entry_name) = lower(field[3])
              AND entity = CASE field[1] WHEN 'user_role' THEN 'role'
                                         WHEN 'location_tag' THEN 'location_tag'
                                         ELSE 'privilege' END) AS right_id
    FROM line
),
pair AS (
    SELECT *, row_number() OVER (PARTITION BY kind, left_id, right_id
                                 ORDER BY file_name, line_no) AS turn
    FROM resolved
    WHERE NOT unreadable AND left_id IS NOT NULL AND right_id IS NOT NULL
)
SELECT file_name, line_no,
       CASE WHEN r.unreadable THEN 'malformed'
            WHEN r.left_id IS NULL THEN 'unknown_left'
            WHEN r.right_id IS NULL THEN 'unknown_right'
            WHEN turn > 1 THEN 'duplicate'
            ELSE 'linked' END AS status,
       pair.kind AS link_kind, pair.left_id, pair.right_id
FROM resolved r
LEFT JOIN pair USING (file_name, line_no)
