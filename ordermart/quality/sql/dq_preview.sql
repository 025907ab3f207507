-- All eight checks of a correct build, passed or not.
SELECT check_name, coalesce(failing.affected_count, 0) AS affected_count,
       failing.affected_count IS NULL AS passed
FROM unnest([
    'dq_row_count_parity', 'dq_duplicate_grain', 'dq_null_amounts', 'dq_negative_amounts',
    'dq_null_category', 'dq_duplicate_customer', 'dq_review_score_range', 'dq_late_flag_consistency'
]) AS checks(check_name)
LEFT JOIN dq_report failing USING (check_name)
ORDER BY check_name
