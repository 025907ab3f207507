-- The open and overdue sales on each calendar day, per state.
SELECT d.date_key, customer_state AS state, count(*) AS open_orders,
       count(*) FILTER (estimated_delivery_date < d.date_key) AS overdue_orders
FROM dated_orders o
JOIN raw_customers USING (customer_id)
JOIN dim_date d ON o.date_key <= d.date_key AND d.date_key < coalesce(delivered_date, 'infinity')
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY ALL
