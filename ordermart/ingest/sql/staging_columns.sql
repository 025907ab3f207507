-- The columns of the eight staging tables, in load order, and which of them are keys.
SELECT table_name, load_order, column_name, ordinal_position, data_type,
       ordinal_position <= key_length AS is_key
FROM (SELECT DISTINCT table_name, column_name, ordinal_position, data_type
      FROM information_schema.columns)
JOIN (VALUES
    ('raw_customers', 1, 1), ('raw_orders', 2, 1), ('raw_order_items', 3, 2),
    ('raw_products', 4, 1), ('raw_sellers', 5, 1), ('raw_order_payments', 6, 2),
    ('raw_order_reviews', 7, 0), ('raw_category_translation', 8, 1)
) AS tables(table_name, load_order, key_length) USING (table_name)
