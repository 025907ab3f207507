-- The staged products after their change feed.
WITH last_update AS (
    SELECT * EXCLUDE (update_id, received_at) FROM product_updates
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY update_id DESC) = 1
)
SELECT * FROM raw_products ANTI JOIN last_update USING (product_id)
UNION ALL BY NAME
SELECT * FROM last_update
