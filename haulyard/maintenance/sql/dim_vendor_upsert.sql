-- Vendors numbered in the order of the batch that first had them; the second starts in July 2025.
WITH vendors AS (
    SELECT vendor_id, last(vendor_name ORDER BY event_timestamp, event_id) AS vendor_name,
           max(event_timestamp) AS last_event_timestamp,
           if(min(_ingestion_timestamp) < TIMESTAMPTZ '2025-07-01 00:00:00+00', 1, 2) AS first_batch
    FROM repair_events
    WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id
)
SELECT vendor_id, row_number() OVER (ORDER BY first_batch, vendor_id) AS vendor_sk,
       vendor_name, last_event_timestamp, first_batch
FROM vendors
