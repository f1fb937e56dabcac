WITH line AS (
    SELECT file_name, line_no, file_kind,
           [trim(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ' ')
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS given,
           list_resize(given, 4, '') AS field
    FROM upload_line
    WHERE line_no > 1 AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
),
account AS (
    SELECT account_id, login_name, false AS is_new, password_hash, salt
    FROM user_account
    WHERE account_kind = 'clinical_user'
    UNION ALL
    SELECT row_number() OVER (ORDER BY file_name, line_no)
               + (SELECT coalesce(max(account_id), 0) FROM user_account),
           field[1], true, 'seed-hash', 'seed-salt'
    FROM (
        FROM line
        WHERE file_kind = 'staff' AND len(given) <= 4 AND field[1] <> ''
          AND NOT EXISTS (FROM user_account WHERE account_kind = 'clinical_user'
                          AND lower(login_name) = lower(field[1]))
        QUALIFY row_number() OVER (PARTITION BY lower(field[1]) ORDER BY file_name, line_no) = 1
    )
),
named AS (
    SELECT entity, lower(entry_name) AS name, min(row_id) AS id FROM master_data GROUP BY ALL
    UNION ALL
    SELECT 'login', lower(login_name), min(account_id) FROM account GROUP BY ALL
),
asked AS (
    SELECT field[1] AS kind, lower(field[2]) AS left_name, lower(field[3]) AS right_name
    FROM line
    WHERE file_kind = 'link' AND len(given) <= 3 AND field[1] IN ('user_role', 'role_privilege')
    UNION ALL
    SELECT 'user_role', lower(login_name), 'desk staff' FROM account WHERE is_new
),
granted AS (
    SELECT kind, l.id AS left_id, r.id AS right_id
    FROM asked
    JOIN named l ON l.name = left_name AND l.entity = if(kind = 'user_role', 'login', 'role')
    JOIN named r ON r.name = right_name AND r.entity = if(kind = 'user_role', 'role', 'privilege')
)
SELECT account.*, count(DISTINCT r.right_id) AS role_count, count(DISTINCT p.right_id) AS privilege_count
FROM account
LEFT JOIN (FROM granted WHERE kind = 'user_role') r ON r.left_id = account_id
LEFT JOIN (FROM granted WHERE kind = 'role_privilege') p ON p.left_id = r.right_id
GROUP BY ALL
