-- The failure types of each make and model, with their share and rank.
SELECT truck_make, truck_model, failure_type, count(*) AS failure_count,
       count(DISTINCT truck_id) AS truck_count,
       count(*) FILTER (severity IN ('HIGH', 'CRITICAL')) AS severe_count,
       count(*) / sum(count(*)) OVER (PARTITION BY truck_make, truck_model) AS share_of_model,
       rank() OVER (PARTITION BY truck_make, truck_model ORDER BY count(*) DESC)::INT AS type_rank
FROM failure_events
GROUP BY truck_make, truck_model, failure_type
