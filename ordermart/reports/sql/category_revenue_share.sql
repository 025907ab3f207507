-- Each category's share of revenue, divided in whole cents to stay exact.
SELECT category_english, amount::DECIMAL(20, 2) AS category_revenue,
       round((cents * 100000 // nullif(sum(cents) OVER (), 0))::BIGINT * 0.001, 2)::DECIMAL(20, 2)
           AS pct_of_total_revenue
FROM (
    SELECT category_english, sum(price) AS amount, (amount * 100)::HUGEINT AS cents
    FROM sale_rows GROUP BY category_english
)
ORDER BY amount DESC NULLS FIRST, category_english
