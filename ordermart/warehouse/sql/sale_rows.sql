-- The fact rows that brought in money.
SELECT * FROM fact_rows WHERE order_status NOT IN ('canceled', 'unavailable')
