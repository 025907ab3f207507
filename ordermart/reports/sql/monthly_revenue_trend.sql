-- Monthly revenue with its growth and three-row moving average.
WITH framed AS (
    SELECT *, lag(revenue) OVER timeline AS prev_month_revenue, lag(cents) OVER timeline AS before,
           sum(cents) OVER recent AS recent_cents, count(cents) OVER recent AS recent_months
    FROM monthly_charges
    WINDOW timeline AS (ORDER BY month NULLS LAST),
           recent AS (ORDER BY month NULLS LAST ROWS 2 PRECEDING)
)
SELECT month, revenue, prev_month_revenue,
       round(((cents - before) * 10000 // nullif(before, 0))::BIGINT * 0.01, 1)::DECIMAL(20, 1)
           AS mom_growth_pct,
       round((recent_cents * 10 // nullif(recent_months, 0))::BIGINT * 0.001, 2)::DECIMAL(20, 2)
           AS revenue_3mo_moving_avg
FROM framed
ORDER BY month NULLS LAST
