SELECT DISTINCT job_id, coalesce(n, 5) AS n
FROM requests
WHERE tool = 'job_run_history' AND job_id IS NOT NULL AND coalesce(n, 5) >= 0
