-- The items whose product and seller exist after the change feeds, with their groups.
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, seller_state,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category_english
FROM raw_order_items
JOIN updated_products USING (product_id)
JOIN updated_sellers USING (seller_id)
LEFT JOIN raw_category_translation USING (product_category_name)
