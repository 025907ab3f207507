-- The staged customers after their change feed.
WITH last_update AS (
    SELECT * EXCLUDE (update_id, received_at) FROM customer_updates
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id DESC) = 1
)
SELECT * FROM raw_customers ANTI JOIN last_update USING (customer_id)
UNION ALL BY NAME
SELECT * FROM last_update
