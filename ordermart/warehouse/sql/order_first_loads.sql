-- The load that first presents each order id: 1 for staging, 2 for the change feed.
SELECT order_id, min(load_no) AS load_no
FROM (SELECT order_id, 1 AS load_no FROM raw_orders UNION ALL SELECT order_id, 2 FROM order_updates)
WHERE order_id IS NOT NULL
GROUP BY ALL
