WITH line AS (
    SELECT quantity, reserved_quantity, unnest(['location', 'product', 'lot']) AS dimension,
           unnest([location_id, product_id, lot_id]) AS group_id
    FROM erp_line
    JOIN master_data ON entity = 'stock_location' AND row_id = location_id
    WHERE fact = 'quant' AND entry_value = 'internal'
),
grouped AS (
    SELECT dimension, group_id, coalesce(sum(quantity), 0) AS held,
           coalesce(sum(reserved_quantity), 0) AS reserved
    FROM line
    WHERE group_id IS NOT NULL OR dimension = 'product'
    GROUP BY dimension, group_id
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY held DESC, group_id NULLS LAST)::INT
           AS rank_no,
       group_id, held::DOUBLE AS quantity, reserved::DOUBLE AS reserved_quantity
FROM grouped
QUALIFY rank_no <= if(dimension = 'lot', 9, 10)
