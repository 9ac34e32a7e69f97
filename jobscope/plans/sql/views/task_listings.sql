SELECT job_id,
       'Tasks for job ' || job_id || ':' || chr(10) || chr(10)
       || string_agg('  Task: ' || task_key || ' | Depends on: ' || depends_on, chr(10) ORDER BY task_key) AS text
FROM {{job_task_list}}
GROUP BY job_id
