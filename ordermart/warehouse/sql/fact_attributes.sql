-- The fact with natural ids in place of surrogate keys.
SELECT order_id, order_item_id, date_key, order_status, price, freight_value, order_payment_total,
       review_score, delivered_date, estimated_delivery_date, is_late,
       customer_id, product_id, seller_id
FROM fact_rows
LEFT JOIN order_payment_totals USING (order_id)
LEFT JOIN latest_review USING (order_id)
