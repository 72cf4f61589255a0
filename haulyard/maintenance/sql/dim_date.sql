-- The days on which a failure occurred or a repair began.
WITH days AS (
    SELECT (failure_timestamp AT TIME ZONE 'UTC')::DATE AS d FROM failure_events
    UNION
    SELECT (repair_start_timestamp AT TIME ZONE 'UTC')::DATE FROM repair_events
)
SELECT d AS date, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
       quarter(d)::INT AS quarter, (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name,
       week(d)::INT AS week_of_year, monthname(d) AS month_name
FROM days
