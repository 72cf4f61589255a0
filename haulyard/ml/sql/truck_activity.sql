-- Each dated failure and each finished repair, with its truck and UTC day.
SELECT truck_id, (failure_timestamp AT TIME ZONE 'UTC')::DATE AS day, true AS failed,
       NULL::DOUBLE AS cost
FROM failure_recurrence
UNION ALL
SELECT truck_id, (repair_end_timestamp AT TIME ZONE 'UTC')::DATE, false, parts_cost
FROM repair_costs
WHERE repair_end_timestamp IS NOT NULL
