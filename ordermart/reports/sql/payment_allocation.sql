-- Each item's part of its order's payments, as the step between two running shares.
WITH weighted AS (
    SELECT order_id, order_item_id, (order_payment_total * 1000)::HUGEINT AS thousandths,
           (greatest(coalesce(price, 0) + coalesce(freight_value, 0), 0) * 100)::BIGINT AS cents,
           if(max(cents) OVER (PARTITION BY order_id) > 0, cents, 1) AS weight
    FROM fact_attributes
), running AS (
    SELECT order_id, order_item_id, round((
        thousandths * sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id)
        // sum(weight) OVER (PARTITION BY order_id)
    )::BIGINT * 0.001, 2) AS paid
    FROM weighted
)
SELECT order_id, order_item_id,
       (paid - lag(paid, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id))::DECIMAL(20, 2)
           AS allocated_payment
FROM running
