-- The failures that no repair addresses.
SELECT *
FROM failure_events f
WHERE NOT EXISTS (SELECT 1 FROM repair_events r WHERE r.addresses_failure_id = f.failure_id)
