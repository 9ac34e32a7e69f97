SELECT job_id, task_key, change_time, depends_on FROM {{views/task_versions}}
