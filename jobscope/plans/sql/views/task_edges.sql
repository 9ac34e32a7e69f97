SELECT d.*
FROM {{views/task_dependencies}} d JOIN {{views/current_tasks}} t ON t.job_id = d.job_id AND t.task_key = d.dependency
