-- Passed, failed and undecided rows for each rule of the silver tables.
WITH rules(dataset, rule, action) AS (
    VALUES ('maintenance_events_clean', 'valid_event_id', 'drop'),
           ('maintenance_events_clean', 'valid_event_type', 'drop'),
           ('maintenance_events_clean', 'valid_event_timestamp', 'drop'),
           ('maintenance_events_clean', 'valid_truck_id', 'drop'),
           ('maintenance_events_clean', 'failure_has_data', 'warn'),
           ('maintenance_events_clean', 'repair_has_data', 'warn'),
           ('failure_events', 'has_failure_details', 'drop'),
           ('failure_events', 'has_failure_type', 'warn'),
           ('failure_events', 'has_severity', 'warn'),
           ('repair_events', 'has_repair_details', 'drop'),
           ('repair_events', 'has_addresses_failure_id', 'warn'),
           ('repair_events', 'has_repair_timestamps', 'warn'),
           ('repair_events', 'valid_repair_time_order', 'warn')
),
judged AS (
    SELECT 'maintenance_events_clean' AS dataset, * FROM latest_deliveries
    UNION ALL
    SELECT 'failure_events', * FROM latest_deliveries WHERE is_clean AND event_type = 'FAILURE'
    UNION ALL
    SELECT 'repair_events', * FROM latest_deliveries WHERE is_clean AND event_type = 'REPAIR'
),
verdicts AS (
    SELECT dataset, rule, action, _source_file,
           CASE rule
               WHEN 'valid_event_id' THEN event_id IS NOT NULL
               WHEN 'valid_event_type' THEN event_type IS NOT NULL
               WHEN 'valid_event_timestamp' THEN event_time IS NOT NULL
               WHEN 'valid_truck_id' THEN truck.truck_id IS NOT NULL
               WHEN 'failure_has_data' THEN event_type <> 'FAILURE' OR failure IS NOT NULL
               WHEN 'repair_has_data' THEN event_type <> 'REPAIR' OR repair IS NOT NULL
               WHEN 'has_failure_details' THEN failure.failure_id IS NOT NULL
               WHEN 'has_failure_type' THEN failure.failure_type IS NOT NULL
               WHEN 'has_severity' THEN failure.severity IS NOT NULL
               WHEN 'has_repair_details' THEN repair.repair_id IS NOT NULL
               WHEN 'has_addresses_failure_id' THEN repair.addresses_failure_id IS NOT NULL
               WHEN 'has_repair_timestamps'
                   THEN repair_start_time IS NOT NULL AND repair_end_time IS NOT NULL
               WHEN 'valid_repair_time_order' THEN repair_end_time >= repair_start_time
           END AS holds
    FROM rules
    LEFT JOIN judged USING (dataset)
)
SELECT dataset, rule, action, count(_source_file) FILTER (holds) AS passed,
       count(_source_file) FILTER (NOT holds) AS failed,
       count(_source_file) FILTER (holds IS NULL) AS unknown
FROM verdicts
GROUP BY ALL
