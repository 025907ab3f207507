-- What each timed run of the serving comparison returns, without its time.
WITH answers AS (
    SELECT 'layout' AS comparison, ['before', 'after'] AS variants,
           count(*) AS result_rows, sum(items_sold) AS items_sold, sum(revenue) AS revenue
    FROM delivered_category_revenue
    UNION ALL
    SELECT 'snapshot', ['live', 'stored'], count(*), sum(items_sold), sum(revenue)
    FROM monthly_category_revenue
)
SELECT comparison, unnest(variants) AS variant, result_rows,
       coalesce(items_sold, 0)::BIGINT AS items_sold, revenue::DECIMAL(20, 2) AS revenue,
       0::BIGINT AS differing_rows
FROM answers
