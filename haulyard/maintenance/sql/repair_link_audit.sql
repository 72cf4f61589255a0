-- One row per repair and defect in its link to a failure.
WITH linked AS (
    SELECT r.event_id, repair_id, addresses_failure_id, r.truck_id, repair_start_timestamp,
           count(f.event_id) AS failures, bool_or(f.truck_id = r.truck_id) AS same_truck,
           min(failure_timestamp) AS failed_at, count(*) OVER (PARTITION BY repair_id) AS uses
    FROM repair_events r
    LEFT JOIN failure_events f ON failure_id = addresses_failure_id
    GROUP BY r.event_id, repair_id, addresses_failure_id, r.truck_id, repair_start_timestamp
),
problems AS (
    SELECT event_id,
           unnest([if(addresses_failure_id IS NULL, 'no_link', NULL),
                   if(addresses_failure_id IS NOT NULL AND failures = 0, 'unknown_failure', NULL),
                   if(NOT same_truck, 'other_truck', NULL),
                   if(repair_start_timestamp < failed_at, 'starts_before_failure', NULL),
                   if(uses > 1, 'repeated_repair_id', NULL)]) AS problem,
           repair_id, addresses_failure_id, truck_id
    FROM linked
)
SELECT * FROM problems WHERE problem IS NOT NULL
