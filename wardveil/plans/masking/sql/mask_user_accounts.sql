WITH account AS (
    SELECT *, account_kind = 'erp_user' AS erp,
           account_kind = 'clinical_user'
               AND coalesce(lower(login_name), '') NOT IN ('admin', 'superman', 'superuser')
               AS ordinary
    FROM user_account
    WHERE account_kind IN ('clinical_user', 'erp_user')
)
SELECT account_id, account_kind,
       CASE WHEN login_name IS NULL THEN NULL
            WHEN ordinary THEN 'username-' || account_id
            WHEN erp AND login_name <> 'admin' THEN 'user-' || account_id
            ELSE login_name END AS login_name,
       if(ordinary OR erp, 'reset-hash', password_hash) AS password_hash,
       if(erp, '', password_plain) AS password_plain,
       if(ordinary, 'reset-salt', salt) AS salt,
       if(ordinary, NULL, secret_question) AS secret_question,
       if(ordinary, NULL, secret_answer) AS secret_answer
FROM account
