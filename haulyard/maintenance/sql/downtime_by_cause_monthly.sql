-- Per month and cause: the trucks it stopped and the hours they lost, overlaps counted once.
WITH swept AS (
    SELECT *, lead(t) OVER w - t AS stretch, sum(step) OVER w AS lasting,
           sum(if(is_planned, 0, step)) OVER w AS lasting_unplanned
    FROM downtime_edges
    WINDOW w AS (PARTITION BY truck_id, date_key, cause ORDER BY t)
)
SELECT date_trunc('month', date_key)::DATE AS month_start, cause,
       count(DISTINCT truck_id) AS truck_count,
       sum(if(lasting > 0, stretch, 0)) / 3.6e9 AS total_downtime_hours,
       sum(if(lasting_unplanned > 0, stretch, 0)) / 3.6e9 AS unplanned_downtime_hours
FROM swept
GROUP BY ALL
