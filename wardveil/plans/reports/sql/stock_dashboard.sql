SELECT 'inventory_value' AS panel, NULL::BIGINT AS location_id, NULL::VARCHAR AS label,
       coalesce(sum(amount), 0)::DOUBLE AS total
FROM erp_line
JOIN master_data ON entity = 'product' AND entry_value = 'product' AND row_id = product_id
WHERE fact = 'valuation'
UNION ALL
SELECT 'location', location_id, entry_name, coalesce(sum(quantity), 0)::DOUBLE
FROM erp_line
JOIN master_data ON entity = 'stock_location' AND entry_value = 'internal' AND row_id = location_id
WHERE fact = 'quant'
GROUP BY location_id, entry_name
