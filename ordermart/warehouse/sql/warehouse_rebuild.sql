-- Rows and constraint violations per warehouse table.
SELECT *, sum(violations) OVER () = 0 AS published
FROM (
    SELECT 'dim_date' AS table_name, count(*) AS row_count, 0::BIGINT AS violations FROM dim_date
    UNION ALL
    SELECT 'dim_customer', count(*), count(*) - count(customer_unique_id) FROM raw_customers
    UNION ALL
    SELECT 'dim_product', count(*), 0 FROM raw_products
    UNION ALL
    SELECT 'dim_seller', count(*), 0 FROM raw_sellers
    UNION ALL
    SELECT 'fact_order_items', count(*), count(*) FILTER (year(date_key) NOT BETWEEN 2016 AND 2018)
    FROM fact_rows
)
