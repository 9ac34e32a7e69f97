SELECT *
FROM (SELECT * FROM job_tasks QUALIFY change_time = max(change_time) OVER (PARTITION BY job_id, task_key))
QUALIFY count(delete_time) OVER (PARTITION BY job_id, task_key) = 0
