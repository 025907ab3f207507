-- Each buyer's orders in sequence, with the days between them and the spend so far.
SELECT order_id, customer_unique_id, (row_number() OVER timeline)::INT AS order_no,
       (date_key - lag(date_key) OVER timeline)::INT AS days_since_previous,
       order_revenue, (sum(order_revenue) OVER timeline)::DECIMAL(20, 2) AS revenue_to_date
FROM (
    SELECT order_id, customer_unique_id, order_purchase_timestamp, date_key,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS order_revenue
    FROM sale_rows
    WHERE customer_unique_id IS NOT NULL AND date_key IS NOT NULL
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
