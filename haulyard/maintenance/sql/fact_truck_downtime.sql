-- Daily downtime with its dimension keys.
SELECT d.truck_id, date_key, d.site_id, d.cause, truck_sk, site_sk, downtime_cause_sk,
       weather_condition_sk, unplanned_downtime_hours, total_downtime_hours
FROM daily_downtime d
LEFT JOIN truck_master t ON t.truck_id = d.truck_id
    AND effective_start_date <= date_key AND date_key < coalesce(effective_end_date, 'infinity')
LEFT JOIN dim_site_conformed USING (site_id)
LEFT JOIN dim_downtime_cause USING (cause)
LEFT JOIN dim_weather_condition USING (weather_condition)
QUALIFY row_number() OVER (PARTITION BY d.truck_id, date_key, d.site_id, d.cause
                           ORDER BY effective_start_date DESC, truck_sk DESC) = 1
