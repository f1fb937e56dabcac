WITH home_partner AS (SELECT partner_id FROM res_partner WHERE country_id BETWEEN 1 AND 2),
home_product AS (SELECT row_id FROM master_data WHERE entity = 'product' AND ref_id BETWEEN 1 AND 4),
line AS (
    FROM erp_line
    WHERE fact = 'sale' AND line_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
      AND team_id BETWEEN 1 AND 10 AND source_id BETWEEN 1 AND 10 AND medium_id BETWEEN 1 AND 10
),
item AS (
    SELECT if(doc_state IN ('draft', 'sent'), 'quotation', 'order') AS panel, doc_id AS item_id,
           amount_untaxed AS total
    FROM erp_document
    JOIN erp_sale_header USING (doc_id)
    WHERE doc_type = 'sale' AND doc_state <> 'cancel'
      AND doc_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
      AND team_id BETWEEN 1 AND 10 AND source_id BETWEEN 1 AND 10 AND medium_id BETWEEN 1 AND 10
      AND partner_id IN (FROM home_partner)
      AND doc_id IN (SELECT doc_id FROM erp_line
                     WHERE fact = 'sale' AND product_id IN (FROM home_product))
    UNION ALL
    SELECT 'customer', partner_id, coalesce(sum(amount), 0)
    FROM line
    WHERE doc_state NOT IN ('draft', 'sent', 'cancel') AND partner_id IS NOT NULL
      AND country_id BETWEEN 1 AND 2 AND categ_id BETWEEN 1 AND 4
    GROUP BY partner_id
    UNION ALL
    SELECT 'revenue', NULL, coalesce(sum(amount), 0)
    FROM line
    WHERE doc_state = 'sale' AND partner_id IN (FROM home_partner)
      AND product_id IN (FROM home_product)
)
SELECT panel,
       row_number() OVER (PARTITION BY panel ORDER BY total DESC NULLS LAST, item_id)::INT AS rank_no,
       item_id, total::DOUBLE AS amount
FROM item
QUALIFY rank_no <= 10
