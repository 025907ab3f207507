-- The product dimension without its surrogate key.
SELECT product_id,
       coalesce(product_category_name_english, product_category_name, 'unknown')
           AS category_english,
       product_weight_g AS weight_g, product_length_cm AS length_cm,
       product_height_cm AS height_cm, product_width_cm AS width_cm
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
