SELECT row_number() OVER (ORDER BY doc_date, doc_id)::INT AS rank_no,
       doc_id, doc_name, doc_date, scheduled_date, partner_id, user_id
FROM erp_document
WHERE doc_type = 'transfer' AND picking_type = 'incoming'
  AND doc_state IN ('assigned', 'waiting', 'confirmed')
  AND scheduled_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
  AND (has_deadline_issue OR least(date_deadline, scheduled_date) < TIMESTAMP '2022-09-15')
QUALIFY rank_no <= 10
