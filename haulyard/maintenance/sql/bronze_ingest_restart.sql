-- What the bronze table holds of each landed file; the second run takes those from mid-February on.
WITH lines AS (
    SELECT source_file, line_text, min(landed_at) OVER (PARTITION BY source_file) AS first_landed,
           try_cast(line_text AS JSON) ->> '$.event_id' AS event_id
    FROM event_lines
)
SELECT source_file AS _source_file,
       if(first_landed < TIMESTAMPTZ '2026-02-15 00:00:00+00', 1, 2) AS run_number,
       count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       count(*) - count(event_id) AS missing_id_count
FROM lines
WHERE regexp_matches(line_text, '\S')
GROUP BY ALL
