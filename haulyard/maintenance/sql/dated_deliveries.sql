-- Bronze rows with their four times read as ISO 8601, UTC where there is no offset.
WITH parsed AS (
    SELECT *,
           list_transform(
               [event_timestamp, failure.failure_timestamp,
                repair.repair_start_timestamp, repair.repair_end_timestamp],
               lambda text: CASE
                   WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                       THEN try_cast(text AS TIMESTAMPTZ)
                   WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                       THEN try_cast(text AS TIMESTAMP) AT TIME ZONE 'UTC'
               END) AS times
    FROM bronze_events
)
SELECT * EXCLUDE (times), times[1] AS event_time, times[2] AS failure_time,
       times[3] AS repair_start_time, times[4] AS repair_end_time
FROM parsed
