WITH header AS (
    FROM erp_document WHERE doc_type IN ('sale', 'purchase', 'invoice')
),
summed AS (
    SELECT doc_id, count(*) AS n, coalesce(sum(amount), 0) AS total
    FROM erp_line
    WHERE fact IN ('sale', 'purchase', 'invoice') AND doc_id IS NOT NULL
    GROUP BY doc_id
)
SELECT doc_id, 'mismatch' AS problem, amount_untaxed::DOUBLE AS header_amount, n AS line_count,
       total::DOUBLE AS line_amount
FROM header JOIN summed USING (doc_id)
WHERE amount_untaxed IS DISTINCT FROM total
UNION ALL
SELECT doc_id, 'no_lines', amount_untaxed, 0, NULL FROM header ANTI JOIN summed USING (doc_id)
UNION ALL
SELECT doc_id, 'no_header', NULL, n, total FROM summed ANTI JOIN header USING (doc_id)
