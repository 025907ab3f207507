-- Three builds with different calendars, and what readers see after each.
WITH attempts AS (
    SELECT attempt, last_day,
           (SELECT count(*) - count(customer_unique_id) FROM raw_customers) AS null_person_rows,
           (SELECT count(*) FROM fact_rows WHERE date_key NOT BETWEEN '2016-01-01' AND last_day)
               AS off_calendar_rows
    FROM (VALUES (1, DATE '2018-12-31'), (2, DATE '2017-12-31'), (3, DATE '2019-12-31'))
        AS calendars(attempt, last_day)
), judged AS (
    SELECT *, null_person_rows + off_calendar_rows = 0 AS published FROM attempts
)
SELECT attempt, null_person_rows, off_calendar_rows, published,
       last_value(if(published, last_day - DATE '2015-12-31', NULL) IGNORE NULLS) OVER so_far
           AS visible_calendar_days,
       if(bool_or(published) OVER so_far, (SELECT count(*) FROM fact_rows), NULL)
           AS visible_fact_rows
FROM judged
WINDOW so_far AS (ORDER BY attempt)
