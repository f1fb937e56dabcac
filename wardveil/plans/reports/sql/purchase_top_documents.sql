WITH listed AS (
    SELECT *, if(doc_state IN ('purchase', 'done'), 'order', 'request') AS kind
    FROM erp_document
    WHERE doc_type = 'purchase' AND doc_state IN ('draft', 'sent', 'to approve', 'purchase', 'done')
      AND doc_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
)
SELECT kind,
       row_number() OVER (
           PARTITION BY kind
           ORDER BY listed.amount_untaxed DESC NULLS LAST, doc_id)::INT AS rank_no,
       doc_id, doc_name, if(kind = 'order', date_approve, create_date) AS shown_date, partner_name,
       user_id, amount_untaxed::DOUBLE AS amount_untaxed
FROM listed
LEFT JOIN res_partner USING (partner_id)
QUALIFY rank_no <= if(kind = 'order', 40, 10)
