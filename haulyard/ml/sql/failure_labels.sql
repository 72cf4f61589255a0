-- The next failure after each truck day, and whether it came within 30 days, if that is known.
SELECT d.truck_id, d.day AS feature_date, min(later.day) AS next_failure_date,
       (next_failure_date - d.day)::INT AS days_to_next_failure,
       CASE WHEN days_to_next_failure <= 30 THEN 1
            WHEN (SELECT max(day) FROM truck_activity WHERE failed) - d.day >= 30 THEN 0
       END AS fails_within_30_days
FROM (SELECT DISTINCT truck_id, day FROM truck_activity) d
LEFT JOIN (SELECT DISTINCT truck_id, day FROM truck_activity WHERE failed) later
    ON later.truck_id = d.truck_id AND later.day > d.day
GROUP BY d.truck_id, d.day
