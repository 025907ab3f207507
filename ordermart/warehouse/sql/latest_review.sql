-- The most recent review of each order.
SELECT order_id, review_id, review_score, review_creation_date
FROM raw_order_reviews
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_creation_date DESC NULLS FIRST, review_answer_timestamp DESC NULLS LAST,
             review_id NULLS LAST, review_score NULLS LAST
)
