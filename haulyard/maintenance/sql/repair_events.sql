-- Clean repairs that have an id, with their link, times, vendor, technicians and parts.
SELECT c.event_id, c.event_timestamp,
       truck_id, truck_vin, truck_make, truck_model, truck_year, truck_status,
       location_site_id, location_site_name, location_city, location_state,
       c.repair.repair_id, c.repair.addresses_failure_id, c.repair.repair_status,
       c.repair.repair_category, c.repair.labor_hours,
       d.repair_start_time AS repair_start_timestamp, d.repair_end_time AS repair_end_timestamp,
       c.service.vendor_id, c.service.vendor_name, c.service.technicians, c.service.parts_used,
       c._ingestion_timestamp, c._source_file
FROM maintenance_events_clean c
JOIN latest_deliveries d ON d.event_id = c.event_id
WHERE c.event_type = 'REPAIR' AND c.repair.repair_id IS NOT NULL
