-- The number of persons who first bought in each month.
SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_customers
FROM cohort_sales
GROUP BY ALL
