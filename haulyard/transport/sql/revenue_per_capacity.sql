-- Revenue per ton of capacity, and how full trucks ran, per month and truck type.
SELECT date_trunc('month', trip_date)::DATE AS month_start, truck_type, count(*) AS trip_count,
       sum(trip_revenue)::DECIMAL(18, 2) AS revenue, sum(capacity_tons) AS capacity_tons,
       sum(trip_revenue) / sum(capacity_tons) AS revenue_per_capacity_ton,
       sum(load_tons) / sum(capacity_tons) FILTER (load_tons IS NOT NULL) AS load_factor
FROM versioned_trips
WHERE capacity_tons > 0
GROUP BY ALL
