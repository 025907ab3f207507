-- The staged sellers after their change feed.
WITH last_update AS (
    SELECT * EXCLUDE (update_id, received_at) FROM seller_updates
    WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY update_id DESC) = 1
)
SELECT * FROM raw_sellers ANTI JOIN last_update USING (seller_id)
UNION ALL BY NAME
SELECT * FROM last_update
