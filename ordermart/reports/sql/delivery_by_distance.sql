-- Lateness and freight by 250 km bands of great-circle distance.
SELECT (250 * floor(2 * 6371 * asin(sqrt(
           sin(radians(c.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2
       )) / 250))::INT AS band_km,
       count(*) AS delivered_items, count(*) FILTER (is_late) AS late_items,
       avg(freight_value) AS avg_freight
FROM fact_rows
LEFT JOIN dim_geography s ON s.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN dim_geography c ON c.zip_code_prefix = customer_zip_code_prefix
WHERE is_late IS NOT NULL
GROUP BY ALL
