-- Runs of two or more failures of one truck and type, each within 168 hours of the last.
WITH sightings AS (
    SELECT truck.truck_id, failure.failure_type, failure.failure_id, failure_time,
           epoch_us(failure_time) - epoch_us(lag(failure_time) OVER (
               PARTITION BY truck.truck_id, failure.failure_type ORDER BY failure_time)) AS pause
    FROM dated_deliveries
    WHERE event_type = 'FAILURE' AND event_id IS NOT NULL AND truck.truck_id IS NOT NULL
        AND failure.failure_id IS NOT NULL AND failure.failure_type IS NOT NULL
        AND failure_time IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > 168 * 3.6e9) OVER (
               PARTITION BY truck_id, failure_type ORDER BY failure_time) AS burst
    FROM sightings
)
SELECT truck_id, failure_type, min(failure_time) AS first_failure,
       max(failure_time) AS last_failure, count(DISTINCT failure_id) AS failure_count
FROM numbered
GROUP BY truck_id, failure_type, burst
HAVING failure_count >= 2
