-- Cumulative revenue per person of each cohort.
SELECT cohort_month, month_offset, cohort_customers,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DECIMAL(20, 2)
           AS cumulative_revenue,
       round(((cumulative_revenue * 1000)::BIGINT // cohort_customers) * 0.001, 2)::DECIMAL(20, 2)
           AS revenue_per_customer
FROM cohort_sales JOIN cohort_sizes USING (cohort_month)
WHERE month_offset IS NOT NULL
GROUP BY cohort_month, month_offset, cohort_customers
