-- The repair vendors under the name of their latest repair, numbered.
SELECT row_number() OVER (ORDER BY vendor_id NULLS FIRST) AS vendor_sk, vendor_id,
       last(vendor_name ORDER BY event_timestamp, event_id) AS vendor_name
FROM repair_events
GROUP BY vendor_id
