-- How far each failure type is overrepresented per weather condition and 10-degree band.
WITH counts AS (
    SELECT weather_condition, floor(weather_temperature_f / 10)::BIGINT * 10 AS temperature_band_f,
           failure_type, count(*) AS failure_count
    FROM failure_events
    GROUP BY ALL
)
SELECT *,
       failure_count / sum(failure_count) OVER (PARTITION BY weather_condition, temperature_band_f)
           AS share_in_weather,
       share_in_weather * sum(failure_count) OVER ()
           / sum(failure_count) OVER (PARTITION BY failure_type) AS lift
FROM counts
