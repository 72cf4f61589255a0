-- Revenue, cost and margin of every job, with its dimension keys.
SELECT job_id, job_sk, customer_sk, pricing_model_sk, job_type_sk,
       (created_at AT TIME ZONE 'UTC')::DATE AS created_date_key,
       (completed_at AT TIME ZONE 'UTC')::DATE AS completed_date_key,
       coalesce(sum(trip_revenue), 0)::DECIMAL(18, 2) AS job_revenue,
       coalesce(sum(trip_cost), 0)::DECIMAL(18, 2) AS job_cost,
       coalesce(sum(trip_revenue - trip_cost), 0)::DECIMAL(18, 2) AS job_margin
FROM haul_jobs
JOIN dim_job USING (job_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_pricing_model USING (pricing_model_id)
LEFT JOIN trips_clean USING (job_id)
GROUP BY ALL
