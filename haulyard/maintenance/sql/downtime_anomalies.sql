-- Site days more than three standard deviations above the 28 days before.
WITH site_days AS (
    SELECT site_id, date_key, sum(unplanned_downtime_hours) AS hours
    FROM daily_downtime
    WHERE site_id IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT site_id,
           unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS date_key
    FROM site_days
    GROUP BY site_id
),
judged AS (
    SELECT site_id, date_key, coalesce(hours, 0) AS unplanned_hours,
           avg(coalesce(hours, 0)) OVER w AS baseline_mean,
           stddev_samp(coalesce(hours, 0)) OVER w AS baseline_stddev
    FROM calendar
    LEFT JOIN site_days USING (site_id, date_key)
    WINDOW w AS (PARTITION BY site_id ORDER BY date_key ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 28
)
SELECT *, (unplanned_hours - baseline_mean) / baseline_stddev AS z_score
FROM judged
WHERE baseline_stddev >= 0.01 AND z_score > 3
