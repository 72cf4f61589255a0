-- The version of each truck on the first of each month from July 2024 to January 2026.
SELECT d::DATE AS snapshot_date, truck_id, truck_sk, truck_type, status, home_site_id,
       capacity_tons, is_current
FROM generate_series(DATE '2024-07-01', DATE '2026-01-01', INTERVAL 1 MONTH) months(d)
JOIN truck_master ON effective_start_date <= d AND d < coalesce(effective_end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY d, truck_id ORDER BY effective_start_date DESC, truck_sk DESC) = 1
