-- All products by revenue with their running share, divided in whole cents to stay exact.
WITH ranked AS (
    SELECT product_id, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
           row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank
    FROM sale_rows
    GROUP BY product_id
)
SELECT *, (sum(revenue) OVER (ORDER BY revenue_rank))::DECIMAL(20, 2) AS cumulative_revenue,
       round((
           (cumulative_revenue * 100)::HUGEINT * 100000
           // nullif((sum(revenue) OVER () * 100)::HUGEINT, 0)
       )::BIGINT * 0.001, 2)::DECIMAL(20, 2) AS cumulative_pct
FROM ranked
