-- One row per valid trip and reason to doubt that it is billed correctly.
WITH latest AS (
    SELECT *
    FROM haul_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC) = 1
),
problems AS (
    SELECT trip_id,
           unnest([if(revenue IS NULL OR revenue = 0, 'not_billed', NULL),
                   if(revenue < 0, 'negative_revenue', NULL),
                   if(j.job_id IS NULL, 'unknown_job', NULL),
                   if(j.job_id IS NOT NULL AND pricing_model_id IS NULL, 'no_tariff', NULL),
                   if(started_at > completed_at, 'after_job_completed', NULL)]) AS problem,
           t.job_id, truck_id, started_at, revenue
    FROM latest t
    LEFT JOIN haul_jobs j ON j.job_id = t.job_id
    WHERE truck_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT * FROM problems WHERE problem IS NOT NULL
