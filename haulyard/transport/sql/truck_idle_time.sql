-- Busy and idle hours between a truck's first start and last end of each working day.
WITH edges AS (
    SELECT truck_id, trip_date, epoch_us(unnest([started_at, ended_at])) AS t,
           unnest([1, -1]) AS step
    FROM trips_clean
    WHERE ended_at > started_at
),
swept AS (
    SELECT *, coalesce(lead(t) OVER w - t, 0) AS stretch, sum(step) OVER w > 0 AS busy
    FROM edges
    WINDOW w AS (PARTITION BY truck_id, trip_date ORDER BY t)
)
SELECT truck_id, trip_date, count(*) // 2 AS trip_count, sum(stretch) / 3.6e9 AS span_hours,
       sum(if(busy, stretch, 0)) / 3.6e9 AS busy_hours,
       sum(if(busy, 0, stretch)) / 3.6e9 AS idle_hours,
       max(if(busy, 0, stretch)) / 3.6e9 AS longest_idle_hours
FROM swept
GROUP BY ALL
