SELECT job_id, task_key, depends_on
FROM {{views/task_versions}}
WHERE delete_time IS NULL
QUALIFY row_number() OVER (PARTITION BY job_id, task_key ORDER BY change_time DESC, depends_on DESC) = 1
