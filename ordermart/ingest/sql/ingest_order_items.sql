-- The valid landed order items, typed.
SELECT record_id, cells['order_id'] AS order_id, cells['order_item_id']::INT AS order_item_id,
       cells['product_id'] AS product_id, cells['seller_id'] AS seller_id,
       cells['shipping_limit_date']::TIMESTAMP AS shipping_limit_date,
       cells['price']::DECIMAL(10, 2) AS price,
       cells['freight_value']::DECIMAL(10, 2) AS freight_value
FROM checked_records
WHERE target_table = 'raw_order_items' AND reason IS NULL
