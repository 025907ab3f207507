-- The orders whose payments differ from their prices and freight.
SELECT order_id, billed::DECIMAL(20, 2) AS billed, paid::DECIMAL(20, 2) AS paid,
       (paid - billed)::DECIMAL(20, 2) AS difference,
       CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid' WHEN difference < 0 THEN 'underpaid' END AS finding
FROM (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS billed
    FROM raw_order_items GROUP BY ALL
)
FULL JOIN (SELECT order_id, coalesce(order_payment_total, 0) AS paid FROM order_payment_totals)
    USING (order_id)
WHERE finding IS NOT NULL
