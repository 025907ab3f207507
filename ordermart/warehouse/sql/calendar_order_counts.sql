-- Each calendar day with the number of orders placed on it.
SELECT d.*, count(o.order_id) AS order_count
FROM dim_date d LEFT JOIN raw_orders o ON o.order_purchase_timestamp::DATE = d.date_key
GROUP BY ALL
