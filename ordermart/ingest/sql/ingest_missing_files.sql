-- The required files that each delivery lacks.
SELECT delivery_id, unnest((SELECT list(DISTINCT table_name) FROM staging_columns)) AS missing_table
FROM (SELECT DISTINCT delivery_id FROM extract_records)
EXCEPT
SELECT delivery_id, target_table FROM extract_records
