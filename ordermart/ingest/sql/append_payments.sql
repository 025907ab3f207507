-- The staged payments and those of every delivered file that keeps the key.
WITH landed AS (
    SELECT *, count(*) FILTER (reason IS NULL)
        OVER (PARTITION BY key_id, key_no ORDER BY delivery_id)
        AS uses_so_far
    FROM checked_records
    WHERE target_table = 'raw_order_payments'
), refused AS (
    SELECT delivery_id
    FROM landed LEFT JOIN raw_order_payments ON order_id = key_id AND payment_sequential = key_no
    WHERE reason IS NOT NULL OR uses_so_far > 1 OR order_id IS NOT NULL
)
SELECT *, NULL::BIGINT AS delivery_id FROM raw_order_payments
UNION ALL
SELECT key_id, key_no, cells['payment_type'], cells['payment_installments']::INT,
       cells['payment_value']::DECIMAL(10, 2), delivery_id
FROM landed ANTI JOIN refused USING (delivery_id)
