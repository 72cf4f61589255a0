-- Billed against estimated revenue of each completed job.
WITH jobs AS (
    SELECT job_id, customer_id, pricing_model_id, count(trip_id) AS trip_count,
           estimated_revenue::DECIMAL(18, 2) AS estimated_revenue,
           coalesce(sum(trip_revenue), 0)::DECIMAL(18, 2) AS actual_revenue
    FROM haul_jobs
    LEFT JOIN trips_clean USING (job_id)
    WHERE completed_at IS NOT NULL AND estimated_revenue IS NOT NULL
    GROUP BY ALL
)
SELECT *, (actual_revenue - estimated_revenue)::DECIMAL(18, 2) AS revenue_variance,
       100 * revenue_variance::DOUBLE / nullif(estimated_revenue, 0) AS variance_pct
FROM jobs
