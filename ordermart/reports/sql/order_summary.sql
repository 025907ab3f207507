-- The fact rolled up to orders.
SELECT order_id, customer_unique_id, order_status, date_key, count(*) AS item_count,
       count(DISTINCT seller_id) AS seller_count, sum(price)::DECIMAL(20, 2) AS price_total,
       sum(freight_value)::DECIMAL(20, 2) AS freight_total,
       order_payment_total, review_score, is_late
FROM fact_attributes JOIN raw_customers USING (customer_id)
GROUP BY ALL
