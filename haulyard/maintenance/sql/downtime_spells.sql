-- Finished breakdowns and logged stops in one list.
WITH stops AS (
    SELECT 'F:' || event_id AS spell_id, truck_id, site_id, failure_type AS cause,
           weather_condition, false AS is_planned, failure_timestamp AS started_at,
           repair_end AS ended_at
    FROM failure_downtime
    UNION ALL
    SELECT 'L:' || log_id, truck_id, site_id, cause, NULL, is_planned IS TRUE, started_at, ended_at
    FROM downtime_logs
)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9 AS hours
FROM stops
WHERE truck_id IS NOT NULL AND ended_at > started_at
