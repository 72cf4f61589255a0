-- The highest revision of each ticket, if it names a truck and a start.
WITH latest AS (
    SELECT *
    FROM haul_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC) = 1
)
SELECT trip_id, (started_at AT TIME ZONE 'UTC')::DATE AS trip_date, job_id, truck_id, driver_id,
       pickup_site_id, drop_site_id, started_at, ended_at, load_tons,
       if(miles > 0, miles, 0) AS trip_miles,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS trip_revenue,
       coalesce(fuel_cost, 0)::DECIMAL(18, 2) AS fuel_cost,
       (coalesce(fuel_cost, 0) + coalesce(labor_cost, 0) + coalesce(other_cost, 0))::DECIMAL(18, 2)
           AS trip_cost
FROM latest
WHERE truck_id IS NOT NULL AND started_at IS NOT NULL
