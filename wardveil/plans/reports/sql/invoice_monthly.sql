SELECT date_trunc('month', line_date)::DATE AS month_start,
       coalesce(sum(amount), 0)::DOUBLE AS invoiced,
       coalesce(sum(amount) FILTER (line_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'),
                0)::DOUBLE AS period_invoiced
FROM erp_line
WHERE line_date IS NOT NULL AND fact = 'invoice' AND doc_state NOT IN ('draft', 'cancel')
  AND move_type IN ('out_invoice', 'out_refund')
GROUP BY month_start
