-- Each failure once, with its keys, the hours since the truck's last failure and the repeat flag.
WITH firsts AS (
    SELECT failure_id, truck_id, location_site_id, failure_type,
           (failure_timestamp AT TIME ZONE 'UTC')::DATE AS date_key
    FROM failure_events
    QUALIFY row_number() OVER (
        PARTITION BY failure_id ORDER BY failure_timestamp NULLS LAST, event_id) = 1
)
SELECT f.failure_id AS failure_event_id, date_key, truck_sk, site_sk, failure_type_sk,
       time_since_last_failure_hours, r.is_repeat_failure_flag IS TRUE AS is_repeat_failure_flag
FROM firsts f
LEFT JOIN truck_master t ON t.truck_id = f.truck_id
    AND effective_start_date <= date_key AND date_key < coalesce(effective_end_date, 'infinity')
LEFT JOIN dim_site s ON s.site_id = f.location_site_id
LEFT JOIN dim_failure_type USING (failure_type)
LEFT JOIN failure_recurrence r ON r.failure_id = f.failure_id
QUALIFY row_number() OVER (
    PARTITION BY f.failure_id ORDER BY effective_start_date DESC, truck_sk DESC) = 1
