-- Product pairs that share at least two sales, by pairing up every basket.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM sale_rows)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING pair_orders >= 2
