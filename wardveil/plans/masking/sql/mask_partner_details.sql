WITH line AS (
    SELECT *, unnest(if(len(addresses) > 0, generate_series(1, len(addresses)), [0])) AS pos
    FROM res_partner
)
SELECT partner_id, pos::INT AS pos,
       coalesce((SELECT 'User ' || min(account_id) FROM user_account u
                 WHERE account_kind = 'erp_user' AND u.partner_id = line.partner_id),
                partner_name) AS partner_name,
       if(pos > 0, 'address1-' || partner_id, NULL) AS address1,
       if(pos > 0, 'address2-' || partner_id, NULL) AS address2,
       if(pos > 0, 'address3-' || partner_id, NULL) AS address3,
       false AS has_thumbnail, octet_length(image)::INT AS image_bytes
FROM line
