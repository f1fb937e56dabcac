WITH line AS (
    SELECT partner_id, doc_id, amount,
           (SELECT min(patient_id) FROM patient_identifier WHERE identifier = partner_ref)
               AS patient_id
    FROM erp_line
    LEFT JOIN res_partner USING (partner_id)
    WHERE fact = 'sale' AND doc_state NOT IN ('draft', 'sent', 'cancel')
)
SELECT patient_id, count(DISTINCT partner_id) AS partners, count(DISTINCT doc_id) AS orders,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM line
GROUP BY patient_id
