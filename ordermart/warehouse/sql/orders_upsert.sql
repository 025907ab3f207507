-- The orders after each one's last update.
WITH last_update AS (
    SELECT * FROM order_updates
    WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    )
)
SELECT *, NULL::BIGINT AS last_update_id FROM raw_orders ANTI JOIN last_update USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, is_deleted, changed_at, received_at), update_id AS last_update_id
FROM last_update
WHERE is_deleted IS NOT TRUE
