-- The mean review score per day of delay.
SELECT delay AS days_vs_estimate, count(*) AS order_count, count(review_score) AS scored_orders,
       avg(review_score) AS avg_review_score
FROM (SELECT DISTINCT order_id, delay FROM fact_rows)
LEFT JOIN (SELECT * FROM latest_review WHERE review_score BETWEEN 1 AND 5) USING (order_id)
GROUP BY ALL
