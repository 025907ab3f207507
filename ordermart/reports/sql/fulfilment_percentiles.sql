-- The exact median and 90th percentile of each stage's seconds, by month.
WITH spans AS (
    SELECT month, unnest(['approval', 'handling', 'transit']) AS stage,
           unnest([
               date_diff('microsecond', order_purchase_timestamp, order_approved_at),
               date_diff('microsecond', order_approved_at, order_delivered_carrier_date),
               date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date)
           ]) AS micros
    FROM dated_orders
)
SELECT month, stage, count(*) AS order_count,
       list(micros ORDER BY micros)[(order_count + 1) // 2] // 1000000 AS p50_seconds,
       list(micros ORDER BY micros)[(9 * order_count + 9) // 10] // 1000000 AS p90_seconds
FROM spans
WHERE micros >= 0
GROUP BY month, stage
