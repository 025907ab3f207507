-- How many well-formed landed records leave each required column empty.
SELECT table_name, c.column_name, count(record_id) AS rows_checked,
       count(record_id) FILTER (cells[c.column_name] IS NULL) AS null_rows
FROM staging_columns c
LEFT JOIN checked_records
    ON target_table = table_name AND (reason IS NULL OR reason IN ('bad_value', 'null_key'))
WHERE is_key OR c.column_name = 'customer_unique_id'
GROUP BY ALL
