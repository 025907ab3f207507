-- The products in the three best revenue ranks of each category.
SELECT category_english, product_id, sum(price)::DECIMAL(20, 2) AS total_revenue,
       count(*) AS units_sold,
       (dense_rank() OVER (PARTITION BY category_english ORDER BY sum(price) DESC NULLS FIRST))::INT
           AS rank_in_category
FROM sale_rows
GROUP BY category_english, product_id
QUALIFY rank_in_category <= 3
ORDER BY category_english, rank_in_category, product_id
