-- The version of each truck that is flagged as current; the newest, if several are.
SELECT *
FROM truck_master
WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY truck_id ORDER BY effective_start_date DESC, truck_sk DESC) = 1
