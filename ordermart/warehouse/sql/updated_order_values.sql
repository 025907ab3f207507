-- The orders after their change feed, with the values that the fact repeats on each item.
SELECT order_id, customer_id, order_status, order_purchase_timestamp::DATE AS date_key,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_delivery_date,
       delivered_date > estimated_delivery_date AS is_late, order_payment_total, review_score
FROM orders_upsert
LEFT JOIN order_payment_totals USING (order_id)
LEFT JOIN latest_review USING (order_id)
