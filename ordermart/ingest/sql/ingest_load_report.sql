-- The outcome of each file under strict loading.
WITH files AS (
    SELECT delivery_id, target_table, load_order,
           count(*) AS record_count, count(reason) AS invalid_records,
           count(key_id) FILTER (reason IS NULL)
               - count(DISTINCT (key_id, key_no)) FILTER (reason IS NULL AND key_id IS NOT NULL)
               AS repeated_keys
    FROM checked_records
    JOIN (SELECT DISTINCT table_name, load_order FROM staging_columns) ON table_name = target_table
    GROUP BY ALL
)
SELECT * EXCLUDE (load_order),
       CASE WHEN count(*) OVER (PARTITION BY delivery_id) < 8 THEN 'incomplete'
            WHEN sum(invalid_records + repeated_keys) OVER earlier > 0 THEN 'skipped'
            WHEN invalid_records + repeated_keys > 0 THEN 'failed'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', record_count, 0) AS rows_loaded
FROM files
WINDOW earlier AS (
    PARTITION BY delivery_id ORDER BY load_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
