-- Per truck and month: the hauling margin less repair parts, beside unplanned downtime.
WITH hauling AS (
    SELECT truck_id, date_trunc('month', trip_date)::DATE AS month_start,
           sum(trip_revenue) AS earned, sum(trip_revenue - trip_cost) AS kept
    FROM trips_clean
    GROUP BY ALL
),
repairing AS (
    SELECT truck_id,
           date_trunc('month', repair_end_timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
           sum(parts_cost) AS spent
    FROM repair_costs
    WHERE repair_end_timestamp IS NOT NULL
    GROUP BY ALL
),
swept AS (
    SELECT truck_id, date_key, if(sum(step) OVER w > 0, lead(t) OVER w - t, 0) AS stretch
    FROM downtime_edges
    WHERE NOT is_planned
    WINDOW w AS (PARTITION BY truck_id, date_key ORDER BY t)
),
standing AS (
    SELECT truck_id, date_trunc('month', date_key)::DATE AS month_start,
           sum(stretch) / 3.6e9 AS hours
    FROM swept
    GROUP BY ALL
)
SELECT truck_id, month_start, coalesce(earned, 0)::DECIMAL(18, 2) AS revenue,
       coalesce(kept, 0)::DECIMAL(18, 2) AS haul_margin, coalesce(spent, 0) AS parts_cost,
       haul_margin - parts_cost AS net_margin, coalesce(hours, 0) AS unplanned_downtime_hours
FROM hauling
FULL JOIN repairing USING (truck_id, month_start)
FULL JOIN standing USING (truck_id, month_start)
