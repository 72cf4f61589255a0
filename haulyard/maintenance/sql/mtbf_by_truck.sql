-- Mean time between failures of each truck.
SELECT truck_id, count(*) AS failure_count, min(failure_timestamp) AS first_failure,
       max(failure_timestamp) AS last_failure, avg(time_since_last_failure_hours) AS mtbf_hours
FROM failure_recurrence
GROUP BY truck_id
