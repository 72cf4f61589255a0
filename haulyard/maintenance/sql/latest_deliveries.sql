-- The winning delivery of each event, valid or not; rows without an id count as one event.
SELECT *,
       event_id IS NOT NULL AND event_type IS NOT NULL
           AND event_time IS NOT NULL AND truck.truck_id IS NOT NULL AS is_clean
FROM dated_deliveries
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingestion_timestamp DESC, event_time DESC NULLS LAST, _source_file DESC,
             event_type IS NULL, truck.truck_id IS NULL,
             event_type = 'FAILURE' AND failure.failure_id IS NULL
                 OR event_type = 'REPAIR' AND repair.repair_id IS NULL,
             location.site_id IS NULL, weather.condition IS NULL, service.vendor_id IS NULL,
             producer IS NULL, event_version IS NULL, notes IS NULL, tags IS NULL) = 1
