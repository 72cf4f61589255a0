-- Hours per truck, day, site and cause during which at least one spell lasts.
WITH swept AS (
    SELECT *, lead(t) OVER w - t AS stretch, sum(step) OVER w AS lasting,
           sum(if(is_planned, 0, step)) OVER w AS lasting_unplanned
    FROM downtime_edges
    WINDOW w AS (PARTITION BY truck_id, date_key, site_id, cause ORDER BY t)
)
SELECT truck_id, date_key, site_id, cause,
       first(weather_condition ORDER BY started_at, spell_id) AS weather_condition,
       sum(if(lasting_unplanned > 0, stretch, 0)) / 3.6e9 AS unplanned_downtime_hours,
       sum(if(lasting > 0, stretch, 0)) / 3.6e9 AS total_downtime_hours
FROM swept
GROUP BY ALL
