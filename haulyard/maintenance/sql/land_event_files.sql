-- What must come back when the bronze events are written as JSON Lines and read again.
SELECT event_id, event_type, event_timestamp, truck.truck_id, notes.dispatcher_note,
       notes.maintenance_note, len(service.parts_used)::INT AS part_count
FROM bronze_events
