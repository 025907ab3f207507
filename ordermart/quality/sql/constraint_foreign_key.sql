-- The ids and dates that their parent table lacks.
SELECT child_table, child_column, missing_value, count(*) AS child_rows
FROM (
    SELECT 'raw_order_items', 'order_id', order_id
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_payments', 'order_id', order_id
    FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_reviews', 'order_id', order_id
    FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', seller_id
    FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL
    SELECT 'raw_orders', 'customer_id', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_orders', 'order_purchase_timestamp', date_key::VARCHAR
    FROM dated_orders ANTI JOIN dim_date USING (date_key)
) AS unmatched(child_table, child_column, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
