-- Revenue and items by month and category.
SELECT month, category_english, sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS items_sold
FROM sale_rows
GROUP BY ALL
ORDER BY month NULLS LAST, category_english
