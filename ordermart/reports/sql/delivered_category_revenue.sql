-- Items and revenue per category for delivered orders.
SELECT category_english, count(*) AS items_sold, sum(price)::DECIMAL(20, 2) AS revenue
FROM fact_rows
WHERE order_status = 'delivered'
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, category_english
