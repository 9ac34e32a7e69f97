SELECT job_id, coalesce(text, 'No tasks found for job ID ''' || job_id || '''') AS report
FROM (SELECT DISTINCT job_id FROM requests WHERE tool = 'job_task_list' AND job_id IS NOT NULL)
LEFT JOIN {{views/task_listings}} USING (job_id)
