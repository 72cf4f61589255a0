-- The whole fleet month by month, with the growth of revenue over the month before.
WITH months AS (
    SELECT date_trunc('month', trip_date)::DATE AS month_start, count(*) AS trip_count,
           count(DISTINCT truck_id) AS active_trucks,
           count(DISTINCT (truck_id, trip_date)) AS truck_days,
           sum(trip_revenue)::DECIMAL(18, 2) AS revenue, sum(trip_cost)::DECIMAL(18, 2) AS cost,
           sum(trip_revenue - trip_cost)::DECIMAL(18, 2) AS margin, sum(trip_miles) AS miles
    FROM trips_clean
    GROUP BY ALL
)
SELECT m.* EXCLUDE (miles), 100 * m.margin::DOUBLE / nullif(m.revenue, 0) AS margin_pct,
       m.revenue / m.truck_days AS revenue_per_truck_day,
       m.margin / m.truck_days AS margin_per_truck_day,
       m.cost / nullif(m.miles, 0) AS cost_per_mile,
       100 * (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) AS revenue_growth_pct
FROM months m
LEFT JOIN months p ON p.month_start + INTERVAL 1 MONTH = m.month_start
