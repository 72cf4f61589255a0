-- Demand and spend per spare part and month.
WITH entries AS (
    SELECT event_id, vendor_id, repair_end_timestamp, unnest(parts_used, recursive := true)
    FROM repair_events
)
SELECT part_id, date_trunc('month', repair_end_timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_cost), 0) AS total_spend,
       count(DISTINCT event_id) AS repair_count, count(DISTINCT vendor_id) AS vendor_count,
       min(unit_cost) AS min_unit_cost, max(unit_cost) AS max_unit_cost
FROM entries
WHERE part_id IS NOT NULL AND repair_end_timestamp IS NOT NULL
GROUP BY ALL
