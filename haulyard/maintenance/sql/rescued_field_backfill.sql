-- Fuel level and technician roles as adopted from the rescued data, and the paths that remain.
WITH parsed AS (
    SELECT event_id, service.technicians AS crew,
           if(json_type(try_cast(_rescued_data AS JSON)) = 'OBJECT', _rescued_data, '{}')::JSON
               AS members
    FROM maintenance_events_clean
),
judged AS (
    SELECT *, (members -> '$."truck.fuel_level_pct"') AS fuel,
           (members -> '$."service.technicians.role"') AS roles,
           (json_type(fuel) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) IS TRUE AS has_fuel,
           (json_type(roles) = 'ARRAY' AND json_array_length(roles) = len(crew)
               AND list_has_all(['VARCHAR'], json_type(roles, '$[*]'))) IS TRUE AS has_roles
    FROM parsed
)
SELECT event_id, if(has_fuel, try_cast(fuel AS DOUBLE), NULL) AS truck_fuel_level_pct,
       list_transform(crew, lambda member, place: CASE WHEN member IS NOT NULL THEN
           struct_insert(member, role := if(has_roles, roles ->> (place - 1), NULL)) END)
           AS technicians,
       list_sort(list_filter(list_distinct(json_keys(members)), lambda path:
           NOT (path = 'truck.fuel_level_pct' AND has_fuel
                OR path = 'service.technicians.role' AND has_roles))) AS remaining_paths
FROM judged
