-- Each labelled reading with its truck's latest features from before the day of the reading.
SELECT reading_id, equipment_id, reading_date, will_fail, feature_date,
       (reading_date - feature_date)::INT AS feature_age_days,
       failures_7d, failures_30d, repairs_30d, avg_cost_30d
FROM equipment_readings
ASOF LEFT JOIN truck_feature_table ON truck_id = equipment_id AND feature_date < reading_date
WHERE will_fail IS NOT NULL
