-- Rolling counts and costs of each truck, for every day on which it failed or was repaired.
WITH past AS (
    SELECT d.truck_id, feature_date, feature_date - day AS ago, failed, cost
    FROM (SELECT DISTINCT truck_id, day AS feature_date FROM truck_activity) d
    JOIN truck_activity a ON a.truck_id = d.truck_id AND day <= feature_date
),
starts AS (
    SELECT truck_id, min(in_service_date) AS in_service FROM truck_master GROUP BY truck_id
)
SELECT truck_id, feature_date, count(*) FILTER (failed AND ago < 7) AS failures_7d,
       count(*) FILTER (failed AND ago < 30) AS failures_30d,
       count(cost) FILTER (ago < 30) AS repairs_30d,
       avg(cost) FILTER (ago < 7) AS avg_cost_7d, avg(cost) FILTER (ago < 30) AS avg_cost_30d,
       avg_cost_30d / nullif(avg(cost) FILTER (ago BETWEEN 30 AND 59), 0) AS cost_trend,
       (min(ago) FILTER (NOT failed))::INT AS days_since_last_repair,
       (feature_date - in_service)::INT AS equipment_age_days
FROM past
LEFT JOIN starts USING (truck_id)
GROUP BY truck_id, feature_date, in_service
