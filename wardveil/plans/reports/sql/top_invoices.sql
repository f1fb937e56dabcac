SELECT row_number() OVER (ORDER BY amount_total DESC NULLS LAST, doc_id)::INT AS rank_no,
       doc_id, doc_name, doc_date, doc_state, payment_state, partner_name,
       amount_untaxed::DOUBLE AS amount_untaxed
FROM erp_document
LEFT JOIN res_partner USING (partner_id)
WHERE doc_type = 'invoice' AND move_type = 'out_invoice'
  AND doc_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
QUALIFY rank_no <= 10
