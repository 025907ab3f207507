-- One row per day of the default calendar.
SELECT day::DATE AS date_key, year(day)::INT AS year, quarter(day)::INT AS quarter,
       month(day)::INT AS month, monthname(day) AS month_name, day(day)::INT AS day,
       isodow(day)::INT AS day_of_week, dayname(day) AS day_name, isodow(day) > 5 AS is_weekend
FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) AS days(day)
