-- Each trip with the one truck version in force on its day, if any.
SELECT c.*, truck_sk, truck_type, capacity_tons
FROM trips_clean c
LEFT JOIN truck_master t ON t.truck_id = c.truck_id
    AND effective_start_date <= trip_date AND trip_date < coalesce(effective_end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY effective_start_date DESC, truck_sk DESC) = 1
