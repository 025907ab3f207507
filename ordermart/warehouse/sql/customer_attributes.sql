-- The customer dimension without its surrogate key.
SELECT customer_id, customer_unique_id, customer_city AS city, customer_state AS state
FROM raw_customers
