-- Clean failures that have an id, with their diagnostics and sensor readings as columns.
SELECT c.event_id, c.event_timestamp, COLUMNS('^truck_'), COLUMNS('^location_'),
       c.failure.failure_id, d.failure_time AS failure_timestamp, c.failure.failure_type,
       c.failure.failure_code, c.failure.severity, c.failure.symptoms,
       c.failure.diagnostics.fault_codes, unnest(c.failure.diagnostics.sensor_readings),
       COLUMNS('^weather_'), c._ingestion_timestamp, c._source_file
FROM maintenance_events_clean c
JOIN latest_deliveries d ON d.event_id = c.event_id
WHERE c.event_type = 'FAILURE' AND c.failure.failure_id IS NOT NULL
