-- Revenue, items and distinct orders for every subset of month, state and category.
SELECT grouping(month, customer_state, category_english)::INT AS rollup_level,
       month, customer_state AS state, category_english, sum(price)::DECIMAL(20, 2) AS revenue,
       count(*) AS items_sold, count(DISTINCT order_id) AS order_count
FROM sale_rows
GROUP BY CUBE (month, customer_state, category_english)
HAVING count(*) > 0
