-- The share of each cohort that buys again so many months later.
SELECT cohort_month, month_offset, count(DISTINCT customer_unique_id) AS active_customers,
       cohort_customers,
       round((active_customers * 10000 // cohort_customers) * 0.01, 1)::DECIMAL(4, 1)
           AS retention_pct
FROM cohort_sales JOIN cohort_sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_customers
ORDER BY cohort_month, month_offset NULLS LAST
