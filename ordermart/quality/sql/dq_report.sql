-- The failing checks of a correct build, counted from the rows behind them.
SELECT check_name, count(*) AS affected_count
FROM (
    SELECT check_name FROM dq_bad_fact_rows
    UNION ALL
    SELECT 'dq_row_count_parity' FROM dq_dropped_items
)
GROUP BY ALL
ORDER BY check_name
