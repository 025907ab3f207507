-- Each fact row once per amount or score check that it fails.
SELECT * EXCLUDE (fails)
FROM (
    SELECT unnest(['dq_null_amounts', 'dq_negative_amounts', 'dq_review_score_range'])
               AS check_name,
           unnest([
               price + freight_value IS NULL,
               least(price, freight_value) < 0,
               review_score < 1 OR review_score > 5
           ]) AS fails,
           order_id, order_item_id, price, freight_value, review_score
    FROM fact_attributes
)
WHERE fails
