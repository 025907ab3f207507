-- The late rate and mean delay of items per state, by exact integer division.
SELECT customer_state AS state, count(*) AS delivered_items,
       count(*) FILTER (is_late) AS late_items,
       round((late_items * 10000 // delivered_items) * 0.01, 1)::DECIMAL(4, 1) AS pct_late,
       round((sum(delay) * 100 // delivered_items)::BIGINT * 0.01, 1)::DECIMAL(10, 1)
           AS avg_days_vs_estimate,
       round((sum(delay) FILTER (is_late) * 100 // nullif(late_items, 0))::BIGINT * 0.01, 1)
           ::DECIMAL(10, 1)
           AS avg_days_late_when_late
FROM fact_rows
WHERE delay IS NOT NULL
GROUP BY customer_state
HAVING delivered_items >= 30
ORDER BY pct_late DESC, state NULLS FIRST
