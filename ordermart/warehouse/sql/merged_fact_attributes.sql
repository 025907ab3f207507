-- The fact after the change feed, without its surrogate key.
SELECT order_id, order_item_id, o.order_purchase_timestamp::DATE AS date_key,
       o.order_status, i.price,
       o.order_delivered_customer_date::DATE AS delivered_date,
       o.order_estimated_delivery_date::DATE AS estimated_delivery_date,
       o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE AS is_late,
       CASE WHEN order_id NOT IN (SELECT order_id FROM fact_rows) THEN 'inserted'
            WHEN last_update_id IS NOT NULL THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM raw_order_items i
JOIN orders_upsert o USING (order_id)
JOIN raw_customers USING (customer_id)
JOIN raw_products USING (product_id)
JOIN raw_sellers USING (seller_id)
