-- Each repair once, with its keys and the cost of its parts and of labor at 100 an hour.
WITH latest AS (
    SELECT c.*, location_site_id, (c.repair_start_timestamp AT TIME ZONE 'UTC')::DATE AS date_key
    FROM repair_costs c JOIN repair_events USING (event_id)
    QUALIFY row_number() OVER (
        PARTITION BY c.repair_id ORDER BY event_timestamp DESC, event_id DESC) = 1
)
SELECT repair_id AS repair_event_id, date_key, truck_sk, site_sk, vendor_sk, failure_type_sk,
       duration_hours AS repair_duration_hours, labor_hours, parts_cost,
       coalesce(labor_hours, 0) * 100 AS labor_cost, parts_cost + labor_cost AS total_cost
FROM latest r
LEFT JOIN truck_master t ON t.truck_id = r.truck_id
    AND effective_start_date <= date_key AND date_key < coalesce(effective_end_date, 'infinity')
LEFT JOIN dim_site s ON s.site_id = r.location_site_id
LEFT JOIN dim_vendor USING (vendor_id)
LEFT JOIN dim_failure_type USING (failure_type)
QUALIFY row_number() OVER (
    PARTITION BY repair_id ORDER BY effective_start_date DESC, truck_sk DESC) = 1
