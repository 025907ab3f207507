-- The fact after the dimensions' change feeds, without its surrogate key.
SELECT order_id, order_item_id, date_key, customer_id, product_id, seller_id, order_status,
       price, freight_value, order_payment_total, review_score,
       delivered_date, estimated_delivery_date, is_late,
       customer_state, category_english, seller_state, coalesce(action, 'inserted') AS merge_action
FROM updated_items
JOIN dated_orders USING (order_id)
JOIN updated_customers USING (customer_id)
LEFT JOIN order_payment_totals USING (order_id)
LEFT JOIN latest_review USING (order_id)
LEFT JOIN (SELECT order_id, order_item_id, 'kept' AS action FROM fact_rows)
    USING (order_id, order_item_id)
