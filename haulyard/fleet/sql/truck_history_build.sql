-- A version for each daily state that differs from the one before.
WITH states AS (
    SELECT *,
           (vin, make, model, model_year, capacity_tons, truck_type, status, home_site_id,
            in_service_date) AS image
    FROM daily_truck_states
),
versions AS (
    SELECT * EXCLUDE (image)
    FROM states
    QUALIFY image IS DISTINCT FROM
        lag(image) OVER (PARTITION BY truck_id ORDER BY effective_start_date)
)
SELECT row_number() OVER (ORDER BY truck_id, effective_start_date) AS truck_sk, *,
       lead(effective_start_date) OVER (PARTITION BY truck_id ORDER BY effective_start_date)
           AS effective_end_date,
       effective_end_date IS NULL AS is_current
FROM versions
