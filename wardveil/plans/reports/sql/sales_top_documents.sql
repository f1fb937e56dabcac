WITH listed AS (
    SELECT *, if(doc_state IN ('draft', 'sent'), 'quotation', 'order') AS kind
    FROM erp_document
    WHERE doc_type = 'sale' AND doc_state <> 'cancel'
      AND doc_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
)
SELECT kind,
       row_number() OVER (
           PARTITION BY kind
           ORDER BY listed.amount_untaxed DESC NULLS LAST,
                    if(kind = 'order', invoice_status, NULL) NULLS LAST, doc_id)::INT AS rank_no,
       doc_id, doc_name, partner_name, user_id, amount_untaxed::DOUBLE AS amount_untaxed
FROM listed
LEFT JOIN res_partner USING (partner_id)
QUALIFY rank_no <= 10
