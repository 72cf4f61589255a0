-- The trucks with open failures, ranked by severity and then by age.
WITH trucks AS (
    SELECT truck_id, count(DISTINCT failure_id) AS open_failures,
           max(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity)) AS level,
           min(failure_timestamp) AS oldest
    FROM current_open_failures
    GROUP BY truck_id
)
SELECT truck_id, open_failures, ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][level] AS worst_severity,
       oldest AS oldest_failure_timestamp,
       ((SELECT epoch_us(max(event_timestamp)) FROM maintenance_events_clean) - epoch_us(oldest))
           / 3.6e9 AS age_hours,
       row_number() OVER (ORDER BY level DESC NULLS LAST, oldest NULLS LAST, truck_id) AS priority
FROM trucks
