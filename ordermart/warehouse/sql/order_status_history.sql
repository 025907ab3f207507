-- Runs of consecutive updates with one status.
WITH events AS (
    SELECT DISTINCT order_id, changed_at, update_id,
           if(is_deleted, 'deleted', order_status) AS status
    FROM order_updates
    WHERE order_id IS NOT NULL AND changed_at IS NOT NULL
), openings AS (
    SELECT * FROM events
    WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline
)
SELECT order_id, (row_number() OVER runs)::INT AS version, status,
       changed_at AS valid_from, lead(changed_at) OVER runs AS valid_to
FROM openings
WINDOW runs AS (PARTITION BY order_id ORDER BY changed_at, update_id)
