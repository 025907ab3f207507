-- Money received per month and payment type, divided in whole cents to stay exact.
SELECT month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       sum(payment_value)::DECIMAL(20, 2) AS paid,
       round((
           (paid * 100)::HUGEINT * 100000
           // nullif((sum(paid) OVER (PARTITION BY month) * 100)::HUGEINT, 0)
       )::BIGINT * 0.001, 2)::DECIMAL(20, 2) AS pct_of_month
FROM raw_order_payments JOIN dated_orders USING (order_id)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY month, payment_type
