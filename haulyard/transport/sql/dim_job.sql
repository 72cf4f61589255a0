-- The jobs and their types, numbered.
SELECT row_number() OVER (ORDER BY job_id) AS job_sk, job_id, job_type,
       if(job_type IS NULL, NULL, dense_rank() OVER (ORDER BY job_type NULLS LAST)) AS job_type_sk
FROM haul_jobs
