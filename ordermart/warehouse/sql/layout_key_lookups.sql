-- All items of the busiest seller, product and person.
WITH keyed AS (
    SELECT unnest(['seller', 'product', 'person']) AS lookup,
           unnest([seller_id, product_id, customer_unique_id]) AS lookup_id,
           order_id, order_item_id, date_key, order_status, price
    FROM fact_rows
), busiest AS (
    SELECT lookup, lookup_id FROM keyed
    WHERE lookup_id IS NOT NULL
    GROUP BY lookup, lookup_id
    QUALIFY row_number() OVER (PARTITION BY lookup ORDER BY count(*) DESC, lookup_id) = 1
)
SELECT * FROM keyed JOIN busiest USING (lookup, lookup_id)
