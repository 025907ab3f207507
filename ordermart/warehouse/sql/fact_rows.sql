-- The items whose order, customer, product and seller all exist, with the columns of each.
SELECT *,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category_english
FROM raw_order_items
JOIN dated_orders USING (order_id)
JOIN raw_customers USING (customer_id)
JOIN raw_products USING (product_id)
JOIN raw_sellers USING (seller_id)
LEFT JOIN raw_category_translation USING (product_category_name)
