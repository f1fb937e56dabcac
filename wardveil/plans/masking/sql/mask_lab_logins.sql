WITH login AS (
    SELECT *, if(login_name <> 'admin', 'user-' || account_id, login_name) AS new_name
    FROM user_account
    WHERE account_kind = 'lab_login'
),
followed AS (
    SELECT s.*,
           coalesce((SELECT arg_min(l.new_name, l.account_id) FROM login l
                     WHERE l.login_name = s.login_name), s.login_name) AS interim
    FROM user_account s
    WHERE s.account_kind = 'lab_staff'
),
staff AS (
    SELECT *, if(EXISTS (FROM login WHERE new_name = interim),
                 interim, 'userwologin-' || account_id) AS new_name
    FROM followed
)
SELECT account_id, account_kind, new_name AS login_name, first_name, last_name,
       'reset-hash' AS password_hash
FROM login
UNION ALL
SELECT account_id, account_kind, new_name, new_name, new_name, password_hash FROM staff
