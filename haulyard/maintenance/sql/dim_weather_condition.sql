-- The weather conditions at failures, numbered.
SELECT row_number() OVER (ORDER BY weather_condition NULLS FIRST) AS weather_condition_sk,
       weather_condition
FROM failure_events
GROUP BY weather_condition
