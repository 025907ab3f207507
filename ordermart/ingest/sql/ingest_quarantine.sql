-- The refused records and why.
SELECT record_id, delivery_id, target_table, reason, column_name
FROM checked_records
WHERE reason IS NOT NULL
