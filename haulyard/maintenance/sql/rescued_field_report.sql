-- The rescued paths per event version; '$' stands for a line that was rescued whole.
WITH paths AS (
    SELECT event_version, _source_file, _ingestion_timestamp,
           unnest(if(json_type(try_cast(_rescued_data AS JSON)) = 'OBJECT',
                     list_distinct(json_keys(try_cast(_rescued_data AS JSON))),
                     ['$'])) AS rescued_path
    FROM bronze_events
    WHERE _rescued_data IS NOT NULL
)
SELECT rescued_path, event_version, count(*) AS row_count,
       count(DISTINCT _source_file) AS file_count,
       min(_ingestion_timestamp) AS first_seen, max(_ingestion_timestamp) AS last_seen
FROM paths
GROUP BY ALL
