-- Items, prices and freight by quarter, weekend and seller state.
SELECT year, quarter, is_weekend, seller_state, count(*) AS item_count,
       sum(price)::DECIMAL(20, 2) AS price_total,
       sum(freight_value)::DECIMAL(20, 2) AS freight_total
FROM fact_rows JOIN dim_date USING (date_key)
GROUP BY ALL
