-- Equal-sized quartiles of buyers by recency, frequency and spend.
SELECT customer_unique_id,
       ((SELECT max(date_key) FROM fact_rows) - last_purchase_date)::INT AS recency_days,
       frequency, monetary,
       (ntile(4) OVER (ORDER BY last_purchase_date NULLS FIRST, customer_unique_id))::INT
           AS recency_score,
       (ntile(4) OVER (ORDER BY frequency, customer_unique_id))::INT AS frequency_score,
       (ntile(4) OVER (ORDER BY monetary NULLS LAST, customer_unique_id))::INT AS monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_total
FROM buyer_totals
ORDER BY rfm_total DESC, customer_unique_id
