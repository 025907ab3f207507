-- Whether each order arrived after its promised day.
SELECT order_id, delivered_date, estimated_delivery_date, is_late FROM dated_orders
