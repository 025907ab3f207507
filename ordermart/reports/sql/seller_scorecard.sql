-- Sales, lateness and review score per seller, ranked within the state.
WITH seller_orders AS (
    SELECT seller_id, order_id, is_late, review_score, count(*) AS items, sum(price) AS amount
    FROM sale_rows LEFT JOIN latest_review USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, seller_state, coalesce(sum(items), 0)::BIGINT AS items_sold,
       count(order_id) AS order_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       avg(is_late::INT) AS late_share,
       avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_review_score,
       (dense_rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC))::INT AS rank_in_state
FROM raw_sellers LEFT JOIN seller_orders USING (seller_id)
GROUP BY seller_id, seller_state
