-- The share of failures per month and type that repeat the truck's previous type.
SELECT date_trunc('month', failure_timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
       failure_type, count(*) AS failure_count,
       count(*) FILTER (is_repeat_failure_flag) AS repeat_count,
       avg(is_repeat_failure_flag::INT) AS repeat_rate,
       count(DISTINCT truck_id) FILTER (is_repeat_failure_flag) AS repeat_trucks
FROM failure_recurrence
GROUP BY ALL
