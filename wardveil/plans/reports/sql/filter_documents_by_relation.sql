SELECT doc_id, doc_type, doc_name, partner_id, amount_untaxed::DOUBLE AS amount_untaxed
FROM erp_document
WHERE doc_date::DATE BETWEEN '2022-06-18' AND '2022-09-15'
  AND doc_id IN (
      SELECT doc_id
      FROM erp_line
      JOIN master_data p ON p.entity = 'product' AND p.row_id = product_id
      JOIN master_data c ON c.entity = 'category' AND c.row_id = p.ref_id
      WHERE c.entry_name IN ('Medicines', 'Surgical supplies'))
  AND partner_id IN (
      SELECT partner_id
      FROM res_partner
      JOIN master_data ON entity = 'country' AND row_id = country_id
      WHERE entry_name IN ('Velmora', 'Okrevia'))
