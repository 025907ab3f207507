-- One payment total per order.
SELECT order_id, count(*) AS payment_count,
       sum(payment_value)::DECIMAL(20, 2) AS order_payment_total
FROM raw_order_payments
GROUP BY ALL
