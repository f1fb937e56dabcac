SELECT coalesce(sum(amount), 0)::DOUBLE AS invoiced, count(DISTINCT doc_id) AS invoices,
       invoiced / nullif(invoices, 0) AS average_invoice,
       coalesce(sum(amount) FILTER (payment_state = 'not_paid'), 0)::DOUBLE AS unpaid
FROM erp_line
WHERE fact = 'invoice' AND move_type IN ('out_invoice', 'out_refund')
  AND doc_state NOT IN ('draft', 'cancel') AND line_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
