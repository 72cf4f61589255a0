-- Revenue, cost and margin of each truck: in all, per working day, per load and per mile.
WITH totals AS (
    SELECT truck_id, count(*) AS trip_count, count(DISTINCT trip_date) AS active_days,
           sum(trip_revenue)::DECIMAL(18, 2) AS revenue, sum(trip_cost)::DECIMAL(18, 2) AS cost,
           sum(trip_revenue - trip_cost)::DECIMAL(18, 2) AS margin, sum(trip_miles) AS miles,
           sum(fuel_cost) AS fuel
    FROM trips_clean
    GROUP BY truck_id
)
SELECT * EXCLUDE (fuel), revenue / active_days AS revenue_per_day,
       cost / active_days AS cost_per_day, margin / active_days AS margin_per_day,
       trip_count / active_days AS loads_per_day, revenue / trip_count AS revenue_per_trip,
       cost / trip_count AS cost_per_load, revenue / nullif(miles, 0) AS revenue_per_mile,
       cost / nullif(miles, 0) AS cost_per_mile, fuel / nullif(miles, 0) AS fuel_cost_per_mile,
       100 * margin::DOUBLE / nullif(revenue, 0) AS margin_pct
FROM totals
