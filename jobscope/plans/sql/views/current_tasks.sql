SELECT DISTINCT job_id, task_key FROM {{views/current_task_rows}}
