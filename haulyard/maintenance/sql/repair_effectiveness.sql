-- For each repair, the truck's next failure of the same type.
SELECT r.event_id, r.truck_id, vendor_id, r.failure_type, f.failure_id AS next_failure_id,
       (epoch_us(f.failure_timestamp) - epoch_us(repair_end_timestamp)) / 3.6e9
           AS hours_to_recurrence,
       (hours_to_recurrence <= 720) IS TRUE AS recurred_within_30_days
FROM repair_costs r
LEFT JOIN failure_recurrence f ON f.truck_id = r.truck_id AND f.failure_type = r.failure_type
    AND f.failure_timestamp > greatest(repair_end_timestamp, r.failure_timestamp)
WHERE repair_end_timestamp IS NOT NULL AND r.failure_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY f.failure_timestamp, f.failure_id) = 1
