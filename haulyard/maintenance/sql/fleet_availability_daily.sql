-- Per day: the registered trucks, and those of them that are down at midnight UTC.
WITH failures AS (
    SELECT truck_id, failure_timestamp AT TIME ZONE 'UTC' AS failed,
           if(repair_count = 0, 'infinity'::TIMESTAMP, repair_end AT TIME ZONE 'UTC') AS fixed
    FROM failure_downtime
),
days AS (
    SELECT unnest(generate_series(min(failed)::DATE, max(failed)::DATE, INTERVAL 1 DAY))::DATE
               AS date_key
    FROM failures
)
SELECT date_key, count(DISTINCT t.truck_id) AS fleet_size,
       count(DISTINCT f.truck_id) AS trucks_down,
       1 - trucks_down / nullif(fleet_size, 0) AS availability
FROM days
LEFT JOIN truck_master t
    ON effective_start_date <= date_key AND date_key < coalesce(effective_end_date, 'infinity')
LEFT JOIN failures f ON f.truck_id = t.truck_id AND failed <= date_key AND fixed > date_key
GROUP BY date_key
