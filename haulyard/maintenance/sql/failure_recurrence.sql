-- Each dated failure once, with the hours since the truck's previous one.
WITH firsts AS (
    SELECT failure_id, truck_id, failure_type, failure_timestamp
    FROM failure_events
    WHERE failure_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY failure_timestamp, event_id) = 1
)
SELECT *,
       (epoch_us(failure_timestamp) - epoch_us(lag(failure_timestamp) OVER w)) / 3.6e9
           AS time_since_last_failure_hours,
       (lag(failure_type) OVER w = failure_type) IS TRUE AS is_repeat_failure_flag
FROM firsts
WINDOW w AS (PARTITION BY truck_id ORDER BY failure_timestamp, failure_id)
