-- One row per failure and truck version in force on its day.
WITH dated AS (
    SELECT *, (failure_timestamp AT TIME ZONE 'UTC')::DATE AS date_key FROM failure_events
)
SELECT failure_id AS failure_event_id, date_key, truck_sk, site_sk, failure_type_sk,
       weather_condition_sk, failure_timestamp, failure_code, severity, truck_odometer_miles,
       truck_engine_hours, battery_voltage, engine_temp_f, hydraulic_pressure_psi,
       brake_line_pressure_psi, oil_pressure_psi, tire_pressure_psi, weather_temperature_f,
       weather_humidity_pct
FROM dated f
LEFT JOIN truck_master t ON t.truck_id = f.truck_id
    AND effective_start_date <= date_key AND date_key < coalesce(effective_end_date, 'infinity')
LEFT JOIN dim_site s ON s.site_id = f.location_site_id
LEFT JOIN dim_failure_type USING (failure_type)
LEFT JOIN dim_weather_condition USING (weather_condition)
