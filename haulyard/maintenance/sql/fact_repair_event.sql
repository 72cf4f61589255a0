-- One row per repair that used parts and truck version in force when work began.
WITH dated AS (
    SELECT *, (repair_start_timestamp AT TIME ZONE 'UTC')::DATE AS date_key
    FROM repair_events
    WHERE len(parts_used) > 0
)
SELECT repair_id AS repair_event_id, addresses_failure_id, date_key, truck_sk, site_sk, vendor_sk,
       repair_start_timestamp, repair_end_timestamp, repair_status, repair_category, labor_hours,
       list_sum(list_transform(parts_used, lambda p: p.quantity * p.unit_cost)) AS repair_cost,
       (floor(epoch(repair_end_timestamp)) - floor(epoch(repair_start_timestamp))) / 3600
           AS repair_duration_hours
FROM dated r
LEFT JOIN truck_master t ON t.truck_id = r.truck_id
    AND effective_start_date <= date_key AND date_key < coalesce(effective_end_date, 'infinity')
LEFT JOIN dim_site s ON s.site_id = r.location_site_id
LEFT JOIN dim_vendor USING (vendor_id)
