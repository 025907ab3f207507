-- Sale rows with their person's first purchase month and the months since.
SELECT customer_unique_id, price,
       min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month,
       date_diff('month', cohort_month, month)::INT AS month_offset
FROM sale_rows
WHERE customer_unique_id IS NOT NULL
QUALIFY cohort_month IS NOT NULL
