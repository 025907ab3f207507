-- Runs of a person's consecutive orders to one city and state.
WITH moves AS (
    SELECT *, [city, state] IS DISTINCT FROM lag([city, state]) OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
    ) AS moved
    FROM raw_orders JOIN customer_attributes USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), versions AS (
    SELECT *, sum(moved::INT) OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
    )::INT AS version
    FROM moves
)
SELECT customer_unique_id, version, city, state, min(order_purchase_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
       count(*) AS order_count
FROM versions
GROUP BY customer_unique_id, version, city, state
