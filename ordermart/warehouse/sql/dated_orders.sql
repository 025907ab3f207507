-- Staged orders with their dates and delay.
SELECT *, order_purchase_timestamp::DATE AS date_key,
       date_trunc('month', order_purchase_timestamp)::DATE AS month,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_delivery_date,
       (delivered_date - estimated_delivery_date)::INT AS delay,
       delay > 0 AS is_late
FROM raw_orders
