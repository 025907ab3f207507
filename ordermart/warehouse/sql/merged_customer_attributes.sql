-- The customer dimension after the landed records and the change feed, without its surrogate key.
WITH versions AS (
    SELECT *, 0 AS load_no, 0 AS place FROM customer_attributes
    UNION ALL
    SELECT key_id, cells['customer_unique_id'], cells['customer_city'], cells['customer_state'],
           1, record_id
    FROM checked_records
    WHERE target_table = 'raw_customers' AND reason IS NULL
    UNION ALL
    SELECT customer_id, customer_unique_id, customer_city, customer_state, 2, update_id
    FROM customer_updates
), merged AS (
    SELECT * EXCLUDE (load_no, place) FROM versions
    WHERE load_no = 0 OR (customer_id IS NOT NULL AND customer_unique_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_no DESC, place DESC) = 1
)
SELECT m.*, CASE WHEN c.customer_id IS NULL THEN 'inserted'
                 WHEN m IS DISTINCT FROM c THEN 'updated'
                 ELSE 'kept' END AS merge_action
FROM merged m LEFT JOIN customer_attributes c ON c.customer_id = m.customer_id
