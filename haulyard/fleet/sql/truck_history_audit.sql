-- One row per truck version and flaw.
WITH ordered AS (
    SELECT *,
           max(coalesce(effective_end_date, 'infinity')) OVER (
               PARTITION BY truck_id ORDER BY effective_start_date, truck_sk
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM truck_master
),
problems AS (
    SELECT truck_sk,
           unnest([if(effective_end_date <= effective_start_date, 'empty', NULL),
                   if(effective_start_date < reach, 'overlap', NULL),
                   if(effective_start_date > reach, 'gap', NULL),
                   if(is_current <> (effective_end_date IS NULL), 'wrong_flag', NULL)]) AS problem,
           truck_id, effective_start_date, effective_end_date
    FROM ordered
)
SELECT * FROM problems WHERE problem IS NOT NULL
