-- The sites of failures, each as its latest failure describes it.
WITH latest AS (
    SELECT *
    FROM failure_events
    QUALIFY row_number() OVER (
        PARTITION BY location_site_id ORDER BY failure_timestamp DESC NULLS LAST, event_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY location_site_id NULLS FIRST) AS site_sk,
       location_site_id AS site_id, location_site_name AS site_name,
       location_latitude AS latitude, location_longitude AS longitude,
       location_city AS city, location_state AS state
FROM latest
