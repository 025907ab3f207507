-- Each buyer's last purchase date, number of orders and spend.
SELECT customer_unique_id, max(date_key) AS last_purchase_date,
       count(DISTINCT order_id) AS frequency, sum(price)::DECIMAL(20, 2) AS monetary
FROM sale_rows
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
