WITH vendor AS (
    SELECT partner_id, count(DISTINCT doc_id) AS orders, coalesce(sum(amount), 0) AS total
    FROM erp_line
    WHERE fact = 'purchase' AND line_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
    GROUP BY partner_id
)
SELECT row_number() OVER (ORDER BY total DESC, partner_id NULLS LAST) AS rank_no,
       partner_id, partner_name, orders, total::DOUBLE AS spend
FROM vendor
LEFT JOIN res_partner USING (partner_id)
