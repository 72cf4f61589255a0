-- The last edit of each truck and UTC day.
SELECT * EXCLUDE (change_id, changed_at),
       (changed_at AT TIME ZONE 'UTC')::DATE AS effective_start_date
FROM truck_changes
QUALIFY row_number() OVER (
    PARTITION BY truck_id, effective_start_date ORDER BY changed_at DESC, change_id DESC) = 1
