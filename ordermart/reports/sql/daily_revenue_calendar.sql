-- Revenue per category for every calendar day, with trailing-week and year-to-date totals.
WITH sold AS (
    SELECT date_key, category_english, price, order_id
    FROM sale_rows SEMI JOIN dim_date USING (date_key)
), days AS (
    SELECT date_key, category_english, count(order_id) AS items_sold,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM (
        SELECT date_key,
               unnest((SELECT list(DISTINCT category_english) FROM sold)) AS category_english
        FROM dim_date
    )
    LEFT JOIN sold USING (date_key, category_english)
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER trailing_week)::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER this_year)::DECIMAL(20, 2) AS revenue_ytd
FROM days
WINDOW trailing_week AS (PARTITION BY category_english ORDER BY date_key ROWS 6 PRECEDING),
       this_year AS (PARTITION BY category_english, year(date_key) ORDER BY date_key)
