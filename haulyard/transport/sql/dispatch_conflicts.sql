-- The trips that overlap other trips of their driver or truck, or downtime of their truck.
WITH timed AS (SELECT * FROM trips_clean WHERE ended_at > started_at),
cuts AS (
    SELECT trip_id, epoch_us(greatest(t.started_at, s.started_at)) AS since,
           epoch_us(least(t.ended_at, s.ended_at)) AS until
    FROM timed t JOIN downtime_spells s
        ON s.truck_id = t.truck_id AND s.started_at < t.ended_at AND t.started_at < s.ended_at
),
fresh AS (
    SELECT trip_id, greatest(0, until - greatest(since, max(until) OVER (
        PARTITION BY trip_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
        AS micros
    FROM cuts
),
counted AS (
    SELECT trip_id, truck_id, driver_id, trip_date,
           (SELECT count(*) FROM timed o WHERE o.driver_id = t.driver_id AND o.trip_id != t.trip_id
               AND o.started_at < t.ended_at AND t.started_at < o.ended_at) AS driver_overlaps,
           (SELECT count(*) FROM timed o WHERE o.truck_id = t.truck_id AND o.trip_id != t.trip_id
               AND o.started_at < t.ended_at AND t.started_at < o.ended_at) AS truck_overlaps,
           (SELECT coalesce(sum(micros), 0) / 3.6e9 FROM fresh WHERE trip_id = t.trip_id)
               AS downtime_hours
    FROM timed t
)
SELECT * FROM counted WHERE driver_overlaps > 0 OR truck_overlaps > 0 OR downtime_hours > 0
