-- The totals per truck and day that any sequence of loads must arrive at.
SELECT truck_id, trip_date AS date_key, sum(trip_revenue)::DECIMAL(18, 2) AS revenue,
       sum(trip_cost)::DECIMAL(18, 2) AS cost,
       sum(trip_revenue - trip_cost)::DECIMAL(18, 2) AS margin,
       count(*) AS trip_count, sum(trip_miles) AS miles_driven
FROM trips_clean
GROUP BY ALL
