-- Truck drivers as their latest staff record has them, numbered.
WITH latest AS (
    SELECT driver_id, driver_name, license_number, employment_status
    FROM driver_records
    QUALIFY row_number() OVER (
        PARTITION BY driver_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY driver_id) AS driver_sk, * FROM latest
