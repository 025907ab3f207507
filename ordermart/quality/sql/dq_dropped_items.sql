-- The staged items that miss the fact, and why.
SELECT i.order_id, order_item_id,
       o.order_id IS NULL AS missing_order,
       o.order_id IS NOT NULL AND c.customer_id IS NULL AS missing_customer,
       p.product_id IS NULL AS missing_product,
       s.seller_id IS NULL AS missing_seller,
       price, freight_value
FROM raw_order_items i
LEFT JOIN raw_orders o ON o.order_id = i.order_id
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
WHERE missing_order OR missing_customer OR missing_product OR missing_seller
