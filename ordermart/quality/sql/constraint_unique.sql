-- The keys that occur more than once in staging and the valid landed records together.
SELECT table_name, key_id, key_no,
       count(*) FILTER (staged) AS staged_rows, count(*) FILTER (NOT staged) AS incoming_rows
FROM (
    SELECT target_table AS table_name, key_id, key_no, false AS staged
    FROM checked_records WHERE reason IS NULL AND key_id IS NOT NULL
    UNION ALL SELECT 'raw_customers', customer_id, NULL, true FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_id, NULL, true FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_id, order_item_id, true FROM raw_order_items
    UNION ALL SELECT 'raw_products', product_id, NULL, true FROM raw_products
    UNION ALL SELECT 'raw_sellers', seller_id, NULL, true FROM raw_sellers
    UNION ALL SELECT 'raw_order_payments', order_id, payment_sequential, true
    FROM raw_order_payments
    UNION ALL SELECT 'raw_category_translation', product_category_name, NULL, true
    FROM raw_category_translation
)
GROUP BY ALL
HAVING count(*) > 1
