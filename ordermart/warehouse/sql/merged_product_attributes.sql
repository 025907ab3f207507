-- The product dimension after the landed product records, without its surrogate key.
WITH delivered AS (
    SELECT cells['product_id'] AS product_id,
           coalesce(product_category_name_english, cells['product_category_name'], 'unknown')
               AS category_english,
           cells['product_weight_g']::DECIMAL(18, 4) AS weight_g,
           cells['product_length_cm']::DECIMAL(18, 4) AS length_cm,
           cells['product_height_cm']::DECIMAL(18, 4) AS height_cm,
           cells['product_width_cm']::DECIMAL(18, 4) AS width_cm
    FROM checked_records
    LEFT JOIN raw_category_translation ON product_category_name = cells['product_category_name']
    WHERE target_table = 'raw_products' AND reason IS NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY cells['product_id'])
)
SELECT *, 'kept' AS merge_action FROM product_attributes ANTI JOIN delivered USING (product_id)
UNION ALL
SELECT d.*, CASE WHEN p.product_id IS NULL THEN 'inserted'
                 WHEN d IS DISTINCT FROM p THEN 'updated'
                 ELSE 'kept' END
FROM delivered d LEFT JOIN product_attributes p ON p.product_id = d.product_id
