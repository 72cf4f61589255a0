-- The latest valid delivery of each event, with sender, truck, place and weather flattened.
SELECT event_id, event_type, event_version, event_time AS event_timestamp,
       producer.system AS producer_system, producer.region AS producer_region,
       producer.site_id AS producer_site_id, producer.device_id AS producer_device_id,
       truck.truck_id, truck.vin AS truck_vin, truck.make AS truck_make,
       truck.model AS truck_model, truck.year AS truck_year,
       truck.capacity_tons AS truck_capacity_tons, truck.home_site_id AS truck_home_site_id,
       truck.status AS truck_status, truck.odometer_miles AS truck_odometer_miles,
       truck.engine_hours AS truck_engine_hours,
       location.site_id AS location_site_id, location.site_name AS location_site_name,
       location.latitude AS location_latitude, location.longitude AS location_longitude,
       location.geofence_zone AS location_geofence_zone, location.city AS location_city,
       location.state AS location_state,
       weather.condition AS weather_condition, weather.temperature_f AS weather_temperature_f,
       weather.humidity_pct AS weather_humidity_pct, weather.wind_mph AS weather_wind_mph,
       weather.visibility_miles AS weather_visibility_miles,
       weather.severity_level AS weather_severity_level,
       failure, repair, service, notes, tags, _ingestion_timestamp, _source_file, _rescued_data
FROM latest_deliveries
WHERE is_clean
