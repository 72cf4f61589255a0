-- The failure types, numbered.
SELECT row_number() OVER (ORDER BY failure_type NULLS FIRST) AS failure_type_sk, failure_type
FROM failure_events
GROUP BY failure_type
