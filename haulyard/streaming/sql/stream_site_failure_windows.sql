-- Distinct failure events, and the critical ones among them, per site and UTC hour.
WITH sightings AS (
    SELECT location.site_id, event_id, failure.severity,
           date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start
    FROM dated_deliveries
    WHERE event_type = 'FAILURE' AND event_id IS NOT NULL AND truck.truck_id IS NOT NULL
        AND location.site_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT site_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (severity = 'CRITICAL') AS critical_count
FROM sightings
GROUP BY ALL
