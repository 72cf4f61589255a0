-- Failure types and the causes of logged stops in one numbered list.
WITH causes AS (
    SELECT failure_type AS cause, true AS is_failure FROM failure_events
    UNION ALL
    SELECT cause, false FROM downtime_logs
)
SELECT row_number() OVER (ORDER BY cause) AS downtime_cause_sk, cause,
       bool_or(is_failure) AS is_failure
FROM causes
WHERE cause IS NOT NULL
GROUP BY cause
