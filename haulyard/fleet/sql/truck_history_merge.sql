-- The register after the edits that are dated later than each truck's newest version.
WITH heads AS (
    SELECT * EXCLUDE (effective_end_date, is_current)
    FROM truck_master
    QUALIFY row_number() OVER (
        PARTITION BY truck_id ORDER BY effective_start_date DESC, truck_sk DESC) = 1
),
states AS (
    SELECT *,
           (vin, make, model, model_year, capacity_tons, truck_type, status, home_site_id,
            in_service_date) AS image
    FROM (SELECT * FROM heads
          UNION ALL
          SELECT NULL, s.*
          FROM daily_truck_states s
          ANTI JOIN heads h
              ON h.truck_id = s.truck_id AND h.effective_start_date >= s.effective_start_date)
),
opened AS (
    SELECT * EXCLUDE (truck_sk, image)
    FROM states
    QUALIFY truck_sk IS NULL AND image IS DISTINCT FROM
        lag(image) OVER (PARTITION BY truck_id ORDER BY effective_start_date)
),
superseded AS (
    SELECT truck_sk, min(o.effective_start_date) AS successor
    FROM heads
    JOIN opened o USING (truck_id)
    GROUP BY truck_sk
)
SELECT m.* REPLACE (least(effective_end_date, successor) AS effective_end_date,
                    is_current AND successor IS NULL AS is_current)
FROM truck_master m
LEFT JOIN superseded USING (truck_sk)
UNION ALL
SELECT (SELECT coalesce(max(truck_sk), 0) FROM truck_master)
           + row_number() OVER (ORDER BY truck_id, effective_start_date),
       *, lead(effective_start_date) OVER w, lead(effective_start_date) OVER w IS NULL
FROM opened
WINDOW w AS (PARTITION BY truck_id ORDER BY effective_start_date)
