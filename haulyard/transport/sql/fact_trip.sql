-- Each trip with the keys of all its dimensions.
SELECT trip_id, trip_date AS date_key, truck_sk, driver_sk, customer_sk, job_sk,
       pickup.site_sk AS pickup_site_sk, dropoff.site_sk AS drop_site_sk, pricing_model_sk,
       trip_revenue, trip_cost, trip_miles
FROM versioned_trips
LEFT JOIN dim_driver USING (driver_id)
LEFT JOIN dim_job USING (job_id)
LEFT JOIN haul_jobs USING (job_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_pricing_model USING (pricing_model_id)
LEFT JOIN dim_site_conformed pickup ON pickup.site_id = pickup_site_id
LEFT JOIN dim_site_conformed dropoff ON dropoff.site_id = drop_site_id
