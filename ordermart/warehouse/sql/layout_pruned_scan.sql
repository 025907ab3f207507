-- The delivered items purchased in the default date range.
SELECT order_id, order_item_id, date_key, customer_id, product_id, seller_id, price, freight_value
FROM fact_rows
WHERE order_status = 'delivered' AND date_key BETWEEN '2018-01-15' AND '2018-03-31'
