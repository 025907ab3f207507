-- The seller dimension without its surrogate key.
SELECT seller_id, seller_city AS city, seller_state AS state FROM raw_sellers
