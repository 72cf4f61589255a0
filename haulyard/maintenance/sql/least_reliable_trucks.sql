-- The ten trucks with the most failures at each home site.
WITH trucks AS (
    SELECT truck_home_site_id AS home_site_id, truck_id,
           count(DISTINCT failure_id) AS failure_count,
           count(DISTINCT failure_id) FILTER (severity = 'CRITICAL') AS critical_count,
           max(failure_timestamp) AS last_failure
    FROM failure_events
    WHERE truck_home_site_id IS NOT NULL
    GROUP BY ALL
)
SELECT home_site_id,
       row_number() OVER (PARTITION BY home_site_id
                          ORDER BY failure_count DESC, critical_count DESC, truck_id)::INT
           AS site_rank,
       truck_id, failure_count, critical_count, last_failure
FROM trucks
QUALIFY site_rank <= 10
