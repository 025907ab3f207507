-- After the order feed: the items of a date range, a status and the formerly busiest ids.
WITH ids AS (
    SELECT unnest(['customer', 'person', 'product', 'seller']) AS lookup,
           unnest([customer_id, customer_unique_id, product_id, seller_id]) AS wanted
    FROM fact_rows
), lookups AS (
    SELECT lookup, wanted FROM ids
    WHERE wanted IS NOT NULL
    GROUP BY lookup, wanted
    QUALIFY row_number() OVER (PARTITION BY lookup ORDER BY count(*) DESC, wanted) = 1
    UNION ALL
    VALUES ('status', 'shipped'), ('date', 'true')
), items AS (
    SELECT unnest(['customer', 'person', 'product', 'seller', 'status', 'date']) AS lookup,
           unnest([customer_id, customer_unique_id, product_id, seller_id, order_status,
                   (date_key BETWEEN '2018-01-15' AND '2018-03-31')::VARCHAR]) AS wanted,
           order_id, order_item_id, date_key, order_status,
           customer_id, customer_unique_id, product_id, seller_id, price
    FROM raw_order_items
    JOIN updated_order_values USING (order_id)
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    JOIN raw_sellers USING (seller_id)
)
SELECT * EXCLUDE (wanted) FROM items JOIN lookups USING (lookup, wanted)
