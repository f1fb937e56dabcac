SELECT date_trunc('month', line_date)::DATE AS month_start,
       coalesce(sum(amount), 0)::DOUBLE AS spend,
       coalesce(sum(amount) FILTER (line_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'),
                0)::DOUBLE AS period_spend
FROM erp_line
WHERE line_date IS NOT NULL AND fact = 'purchase' AND doc_state NOT IN ('draft', 'sent', 'cancel')
GROUP BY month_start
