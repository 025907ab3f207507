-- The running total of monthly revenue and each month's share.
SELECT month, revenue,
       (sum(revenue) OVER (ORDER BY month NULLS LAST))::DECIMAL(20, 2) AS cumulative_revenue,
       round((cents * 100000 // nullif(sum(cents) OVER (), 0))::BIGINT * 0.001, 2)::DECIMAL(20, 2)
           AS pct_of_total_revenue
FROM monthly_charges
ORDER BY month NULLS LAST
