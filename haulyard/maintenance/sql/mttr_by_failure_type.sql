-- Mean time to repair per month and failure type.
SELECT date_trunc('month', repair_end_timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
       failure_type, count(*) AS repair_count, avg(duration_hours) AS mttr_hours,
       min(duration_hours) AS min_hours, max(duration_hours) AS max_hours
FROM repair_costs
WHERE duration_hours IS NOT NULL
GROUP BY ALL
