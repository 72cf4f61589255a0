-- Each truck day's unplanned hours, priced by the truck's days without any among the last 30.
WITH spans AS (
    SELECT truck_id, epoch_us(started_at) AS since, epoch_us(ended_at) AS until,
           unnest(generate_series(floor(since / 864e8)::BIGINT, ceil(until / 864e8)::BIGINT - 1))
               AS day
    FROM downtime_spells
    WHERE NOT is_planned
),
pieces AS (
    SELECT truck_id, day, greatest(since, day * 86400000000) AS since,
           least(until, (day + 1) * 86400000000) AS until
    FROM spans
),
fresh AS (
    SELECT truck_id, day, greatest(0, until - greatest(since, max(until) OVER (
        PARTITION BY truck_id, day ORDER BY since
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS micros
    FROM pieces
),
down AS (
    SELECT truck_id, DATE '1970-01-01' + day::INT AS date_key, sum(micros) / 3.6e9 AS hours
    FROM fresh
    GROUP BY truck_id, day
),
undisturbed AS (
    SELECT * FROM trips_clean t ANTI JOIN down d ON d.truck_id = t.truck_id AND date_key = trip_date
),
baselines AS (
    SELECT d.truck_id, date_key, hours AS unplanned_hours,
           (SELECT 30 - count(*) FROM down e WHERE e.truck_id = d.truck_id
               AND e.date_key BETWEEN d.date_key - 30 AND d.date_key - 1)::INT AS baseline_days,
           coalesce(sum(trip_revenue), 0)::DECIMAL(18, 2) AS baseline_revenue,
           coalesce(sum(trip_revenue - trip_cost), 0)::DECIMAL(18, 2) AS baseline_margin
    FROM down d
    LEFT JOIN undisturbed t
        ON t.truck_id = d.truck_id AND trip_date BETWEEN date_key - 30 AND date_key - 1
    GROUP BY d.truck_id, d.date_key, hours
)
SELECT *,
       baseline_revenue::DOUBLE / nullif(baseline_days, 0) * unplanned_hours / 24 AS lost_revenue,
       baseline_margin::DOUBLE / nullif(baseline_days, 0) * unplanned_hours / 24 AS lost_margin
FROM baselines
