-- Repair cost per truck and month, beside the month before and the running total.
WITH months AS (
    SELECT truck_id,
           date_trunc('month', repair_end_timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
           count(*) AS repair_count, sum(parts_cost) AS parts_cost,
           coalesce(sum(labor_hours), 0) AS labor_hours
    FROM repair_costs
    WHERE repair_end_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, coalesce(p.parts_cost, 0) AS previous_month_parts_cost,
       sum(m.parts_cost) OVER (PARTITION BY m.truck_id ORDER BY m.month_start)
           AS cumulative_parts_cost
FROM months m
LEFT JOIN months p ON p.truck_id = m.truck_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
