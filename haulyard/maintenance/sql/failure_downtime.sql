-- Per failure: the wait for its first repair, the time under repair, and both together.
WITH spans AS (
    SELECT f.event_id, failure_id, f.truck_id, f.location_site_id AS site_id, failure_type,
           weather_condition, failure_timestamp, count(r.event_id) AS repair_count,
           min(repair_start_timestamp) AS repair_start, max(repair_end_timestamp) AS repair_end
    FROM failure_events f
    LEFT JOIN repair_events r ON addresses_failure_id = failure_id
    GROUP BY ALL
)
SELECT *,
       (epoch_us(repair_start) - epoch_us(failure_timestamp)) / 3.6e9 AS diagnostic_wait_hours,
       (epoch_us(repair_end) - epoch_us(repair_start)) / 3.6e9 AS repair_duration_hours,
       (epoch_us(repair_end) - epoch_us(failure_timestamp)) / 3.6e9 AS total_downtime_hours
FROM spans
