SELECT job_id, task_key, change_time, delete_time, depends_on
FROM {{views/task_versions}}
QUALIFY row_number() OVER (PARTITION BY job_id, task_key ORDER BY change_time DESC, delete_time DESC,
    depends_on DESC) = 1
