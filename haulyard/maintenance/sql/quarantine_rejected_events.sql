-- The latest deliveries, and all rows without an id, that break a drop rule.
WITH judged AS (
    SELECT * EXCLUDE (is_clean) FROM latest_deliveries WHERE event_id IS NOT NULL
    UNION ALL
    SELECT * FROM dated_deliveries WHERE event_id IS NULL
),
verdicts AS (
    SELECT *,
           list_filter([if(event_id IS NULL, 'valid_event_id', NULL),
                        if(event_type IS NULL, 'valid_event_type', NULL),
                        if(event_time IS NULL, 'valid_event_timestamp', NULL),
                        if(truck.truck_id IS NULL, 'valid_truck_id', NULL)],
                       lambda name: name IS NOT NULL) AS broken,
           CASE WHEN len(broken) > 0 THEN 'maintenance_events_clean'
                WHEN event_type = 'FAILURE' AND failure.failure_id IS NULL THEN 'failure_events'
                WHEN event_type = 'REPAIR' AND repair.repair_id IS NULL THEN 'repair_events'
           END AS dataset
    FROM judged
)
SELECT dataset,
       CASE dataset WHEN 'failure_events' THEN ['has_failure_details']
                    WHEN 'repair_events' THEN ['has_repair_details']
                    ELSE broken END AS failed_rules,
       event_id, event_type, event_timestamp, truck.truck_id,
       _ingestion_timestamp, _source_file, _rescued_data
FROM verdicts
WHERE dataset IS NOT NULL
