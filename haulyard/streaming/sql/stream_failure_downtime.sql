-- Each delivered failure with each delivered repair of it that ends within 720 hours.
WITH usable AS (
    SELECT * FROM dated_deliveries WHERE event_id IS NOT NULL AND truck.truck_id IS NOT NULL
)
SELECT DISTINCT f.failure.failure_id, r.repair.repair_id, f.truck.truck_id,
       f.failure_time AS failure_timestamp, r.repair_end_time AS repair_end_timestamp,
       (epoch_us(r.repair_end_time) - epoch_us(f.failure_time)) / 3.6e9 AS downtime_hours
FROM usable f
JOIN usable r ON r.repair.addresses_failure_id = f.failure.failure_id
WHERE f.event_type = 'FAILURE' AND r.event_type = 'REPAIR' AND r.repair.repair_id IS NOT NULL
    AND downtime_hours BETWEEN 0 AND 720
