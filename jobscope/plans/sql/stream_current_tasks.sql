SELECT job_id, task_key, change_time, depends_on
FROM {{views/task_versions}} JOIN {{views/current_tasks}} USING (job_id, task_key)
QUALIFY row_number() OVER (PARTITION BY job_id, task_key ORDER BY change_time DESC, depends_on DESC) = 1
