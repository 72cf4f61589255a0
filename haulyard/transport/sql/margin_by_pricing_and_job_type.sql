-- Margin per tariff and job type, per tariff, per job type and in total.
SELECT ['both', 'pricing_model', 'job_type', 'total'][grouping(pricing_model_id, job_type) + 1]
           AS grain,
       pricing_model_id, job_type, count(DISTINCT job_id) AS job_count, count(*) AS trip_count,
       sum(trip_revenue)::DECIMAL(18, 2) AS revenue, sum(trip_cost)::DECIMAL(18, 2) AS cost,
       sum(trip_revenue - trip_cost)::DECIMAL(18, 2) AS margin,
       100 * margin::DOUBLE / nullif(revenue, 0) AS margin_pct
FROM trips_clean
JOIN haul_jobs USING (job_id)
GROUP BY CUBE (pricing_model_id, job_type)
HAVING count(*) > 0
