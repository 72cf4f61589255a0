-- How many downtime measures are negative or missing.
WITH measured AS (
    SELECT rule, event_id,
           CASE rule WHEN 'valid_total_downtime' THEN total_downtime_hours
                     WHEN 'valid_repair_duration' THEN repair_duration_hours
                     ELSE diagnostic_wait_hours END AS hours
    FROM unnest(['valid_total_downtime', 'valid_repair_duration', 'valid_diagnostic_wait']) r(rule)
    LEFT JOIN failure_downtime ON true
)
SELECT rule, count(event_id) FILTER (hours >= 0 OR hours IS NULL) AS passed,
       count(event_id) FILTER (hours < 0) AS failed,
       count(event_id) FILTER (hours IS NULL) AS null_values,
       min(hours) FILTER (hours < 0) AS worst_hours
FROM measured
GROUP BY rule
