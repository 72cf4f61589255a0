-- Totals per truck and day, with the truck version and the site of the most pickups.
WITH counted AS (
    SELECT *,
           count(pickup_site_id) OVER (PARTITION BY truck_id, trip_date, pickup_site_id) AS pickups
    FROM versioned_trips
    LEFT JOIN dim_site_conformed ON site_id = pickup_site_id
)
SELECT truck_id, trip_date AS date_key, truck_sk,
       first(site_sk ORDER BY pickups DESC, pickup_site_id) AS primary_site_sk,
       sum(trip_revenue)::DECIMAL(18, 2) AS revenue, sum(trip_cost)::DECIMAL(18, 2) AS cost,
       sum(trip_revenue - trip_cost)::DECIMAL(18, 2) AS margin,
       count(*) AS trip_count, sum(trip_miles) AS miles_driven
FROM counted
GROUP BY ALL
