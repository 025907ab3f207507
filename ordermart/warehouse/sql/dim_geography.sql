-- The median location of each zip prefix.
SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng
FROM (SELECT DISTINCT zip_code_prefix, lat, lng FROM zip_points)
WHERE zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0)
GROUP BY zip_code_prefix
