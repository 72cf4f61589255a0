-- Cost and duration of every repair, with the earliest report of the failure it addresses.
SELECT r.event_id, repair_id, r.truck_id, vendor_id, repair_category, repair_start_timestamp,
       repair_end_timestamp, labor_hours,
       CASE WHEN repair_end_timestamp >= repair_start_timestamp
            THEN (epoch_us(repair_end_timestamp) - epoch_us(repair_start_timestamp)) / 3.6e9
       END AS duration_hours,
       coalesce(list_sum(list_transform(parts_used, lambda p: p.quantity * p.unit_cost)), 0)
           AS parts_cost,
       failure_type, severity, failure_timestamp
FROM repair_events r
LEFT JOIN failure_events f ON failure_id = addresses_failure_id
QUALIFY row_number() OVER (
    PARTITION BY r.event_id ORDER BY failure_timestamp NULLS LAST, f.event_id) = 1
