-- Speed and cost per vendor, also against the fleet's means for the same failure types.
WITH expected AS (
    SELECT *, avg(parts_cost) OVER w AS usual_cost, avg(duration_hours) OVER w AS usual_hours
    FROM repair_costs
    WINDOW w AS (PARTITION BY failure_type)
)
SELECT vendor_id, vendor_name, count(*) AS repair_count, avg(duration_hours) AS mttr_hours,
       sum(parts_cost) AS total_parts_cost, avg(parts_cost) AS avg_parts_cost,
       sum(parts_cost) / nullif(sum(usual_cost), 0) AS cost_index,
       sum(duration_hours) / nullif(sum(usual_hours) FILTER (duration_hours IS NOT NULL), 0)
           AS duration_index
FROM expected
JOIN dim_vendor USING (vendor_id)
GROUP BY ALL
