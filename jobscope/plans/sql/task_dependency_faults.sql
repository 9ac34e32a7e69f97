SELECT *
FROM (
    SELECT *,
           CASE WHEN dependency = task_key THEN 'self'
                WHEN NOT EXISTS (FROM job_tasks t WHERE t.job_id = d.job_id AND t.task_key = d.dependency)
                    THEN 'unknown'
                WHEN NOT EXISTS (FROM {{views/current_tasks}} t WHERE t.job_id = d.job_id AND t.task_key = d.dependency)
                THEN 'deleted' END AS fault
    FROM {{views/task_dependencies}} d
)
WHERE fault IS NOT NULL
