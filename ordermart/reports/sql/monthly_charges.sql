-- Price plus freight of each month's sales, also in whole cents for exact integer division.
SELECT month, sum(price + freight_value)::DECIMAL(20, 2) AS revenue,
       (revenue * 100)::HUGEINT AS cents
FROM sale_rows
GROUP BY month
